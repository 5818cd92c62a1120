"""Small edge-case datasets. All values are synthetic, and many are deliberately invalid."""

import csv
import io
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duskwatt.schemas import INVENTORY, TABLES

LONG_ID = "zz" + "9" * 30
EQUIPMENT = [
    *(f"zz{n}" for n in range(40)),
    *["zzNOTAG"] * 20,
    "zzÉ",
    "zz",
    "z",
    " zz1",
    "EM1",
    "",
]
EQUIPMENT += [LONG_ID, LONG_ID + "a", LONG_ID + "b"]
LOCATIONS = [
    *(f"{n:04d}" for n in range(25)),
    *["0100"] * 10,
    "",
    "é1",
    "😀",
    "ｚ",
    "L" * 32 + "x",
    "L" * 32 + "y",
]
RATES = [
    "R39",
    "R150",
    "R250",
    "LED24",
    "LED36",
    "ZERO",
    "NOWATT",
    "TWICE",
    "MINUS",
    "",
    "NOPE",
    "R" * 16 + "x",
]
TEXTS = [
    "",
    " ",
    "NULL",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    " padded ",
    "#1",
    "灯具",
]
BAD_FIELDS = [
    "12 W",
    " 7",
    "1.5",
    "+5",
    "-0",
    "1e3",
    "1e999",
    "NaN",
    "9" * 19,
    "2147483648",
    "0x1F",
    "1d",
    ".",
    ".5",
]
BAD_FIELDS += [
    "2023-02-30",
    "2024-02-29",
    "2024-2-9",
    "03/01/2020",
    "0000-01-01",
    "x" * 17,
    "é" * 16,
    "y" * 300,
]

# Street start coordinates cover the equator, the antimeridian, the North Pole and typical mid-latitude locations.
STREET_STARTS = [
    (0.0, -0.001),
    (45.0, 179.998),
    (89.9985, 10.0),
    (30.199, -119.801),
    (30.2, -119.8),
    (-33.9, 18.4),
]


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write one Parquet file per table from tuple or dict rows. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        input_rows = tables.get(name, [])
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in input_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


class EdgeCaseTables:
    """Generate random low-cardinality tables to exercise combinations of duplicates, ties and nulls."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def write(self, output_dir: Path) -> str:
        lights = self.lights()
        return write_tables(
            output_dir,
            billing_connections=self.with_repeats(
                [self.connection() for _ in range(300)]
            ),
            billing_equipment=[
                (self.text(EQUIPMENT[:42] + EQUIPMENT[60:]), self.equipment_class())
                for _ in range(50)
            ],
            rate_history=self.with_repeats([self.history_row() for _ in range(1200)]),
            connection_changes=self.with_repeats(
                [self.change(change_id) for change_id in range(250)]
            ),
            rate_wattage=self.rates(),
            darkness_daily=self.darkness(),
            street_lights=self.with_repeats(lights),
            street_lights_prior=self.with_repeats(self.edited(lights)),
            light_export_lines=self.export_lines(
                self.with_repeats(self.edited(lights))
            ),
        )

    def pick(self, values, null_probability: float = 0.06):
        return (
            None
            if self.random.random() < null_probability
            else self.random.choice(values)
        )

    def text(self, values) -> str | None:
        """Return a random value or None, occasionally changing its case or adding trailing spaces."""
        value = self.pick(values)
        return value and self.random.choice(
            [value] * 5 + [value.upper(), value.lower(), value + "  "]
        )

    def with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self.random.sample(rows, len(rows) // 20)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def moment(self) -> datetime | None:
        edge_cases = [
            datetime(1900, 1, 1),
            datetime(1900, 1, 1, 8),
            datetime(2025, 3, 1),
            datetime(2025, 3, 2),
        ]
        edge_cases += [
            datetime(2024, 1, 1),
            datetime(2024, 2, 29),
            datetime(2015, 3, 1),
            datetime(2024, 12, 31, 23, 59),
        ]
        random_timestamp = datetime(2012, 1, 1) + timedelta(
            hours=self.random.randrange(24 * 365 * 14)
        )
        return self.pick([*edge_cases, *[random_timestamp] * 8])

    def connection(self) -> tuple:
        status = self.text(
            ["Active"] * 5
            + ["Disconnected", "Pending", "", " Active", "Active" + " " * 26 + "x"]
        )
        light_count = self.pick(
            [
                Decimal(text)
                for text in ("1", "1", "2", "10", "0", "-3", "2.9", "-0.5", "400")
            ]
        )
        return (
            self.text(LOCATIONS),
            self.text(EQUIPMENT),
            self.moment(),
            self.moment(),
            status,
            light_count,
        )

    def equipment_class(self) -> str | None:
        return self.text(["YARD", "Flood", "Façade", "", 'pole, 30" arm ' * 6])

    def history_row(self) -> tuple:
        sequence = self.pick(
            [1, 1, 2, 2, 3, 3, 3, 0, -1, 65535, 65536, 200000, -(2**31), 2**31 - 1]
        )
        return self.text(LOCATIONS), self.text(EQUIPMENT), sequence, self.text(RATES)

    def change(self, change_id: int) -> tuple:
        start = self.random.choice(
            [datetime(2025, 3, 9), datetime(2025, 3, 31, 22), datetime(2025, 4, 1, 4)]
        )
        changed_at = start + timedelta(
            minutes=15 * self.random.randrange(16),
            microseconds=self.random.choice([0, 0, 1]),
        )
        posted_at = changed_at + timedelta(
            hours=self.random.choice([0, 1, 24, 25, 24 * 21, -1])
        )
        op = self.random.choice(["insert", "update", "update", "delete", "DELETE"])
        values = self.connection()
        return (
            change_id,
            op,
            changed_at,
            posted_at,
            *(values[:2] + (None,) * 4 if op == "delete" else values),
        )

    @staticmethod
    def rates() -> list[tuple]:
        return [
            ("R39", "S39", "Sodium", 39, 70),
            ("r150 ", "", None, 150, 100),
            ("R250", "S" * 20, 'Mercury, 30" ' * 6, 250, 250),
            ("LED24", None, "LED area", 24, 70),
            ("LED36", "S36", "led area", 36, 100),
            ("ZERO", "S0", "LED none", 0, 70),
            ("NOWATT", "S1", "Own lamp", None, None),
            ("TWICE", "S2", "Halide", 100, 100),
            ("twice", "S2", "LED", 40, 100),
            ("MINUS", "S3", "Halide", -50, -50),
            ("R" * 16 + "y", "S4", "Halide", 1000, 70),
            (None, "S5", "Neon", 60, 60),
            ("UNUSED", "S6", "Neon", 66, 60),
        ]

    def darkness(self) -> list[tuple]:
        """Generate daily darkness hours, including the leap day but omitting August and the 13th of each month."""
        days = [date(2024, 1, 1) + timedelta(days=n) for n in range(366)]
        hours = (Decimal(self.random.randrange(85000, 150000)) / 10000 for _ in days)
        return [
            (day.month, day.day, next(hours))
            for day in days
            if day.month != 8 and day.day != 13
        ]

    def light(
        self, light_id: int, latitude: float, longitude: float, circuits: list[str]
    ) -> dict:
        bad_coordinates = [
            (0.0, 0.0),
            (longitude, latitude),
            (None, longitude),
            (math.nan, 1.0),
            *[(12.5, 12.5)] * 4,
        ]
        if self.random.random() < 0.12:
            latitude, longitude = self.random.choice(bad_coordinates)
        return {
            "object_id_1": self.pick([light_id] * 30 + [light_id + 3], 0.02),
            "object_id": self.pick([0, light_id + 7000]),
            "street": self.text(
                ["Alder Street", "Alder St", "Aldr Street", "Öst Lane", *TEXTS]
            ),
            "kwh_hr": self.pick(
                [
                    0.039,
                    0.145,
                    0.5,
                    1.0,
                    1.0001,
                    0.0,
                    -0.0,
                    -0.2,
                    39.0,
                    math.nan,
                    math.inf,
                    1e-9,
                ]
            ),
            "subtype_cd": self.text(
                ["Streetlight"] * 4
                + ["Decorative Streetlight", "Rental Light", " Streetlight"]
            ),
            "manufacturer": self.text(["Acmé", "Borealis, Ltd.", ""]),
            "model": self.text(["A-1", "B-2", ""]),
            "light_type": self.text(["LED", "HPS", ""]),
            "image_path": self.pick([f"photos\\{light_id}.jpg"], 0.4),
            "date_installed": self.pick(
                [date(1900, 1, 1), date(1999, 12, 31), date(2020, 2, 29)]
            ),
            "tag_number": self.text(["", "A-", f"T{light_id % 50}", "T" * 60]),
            "latitude": latitude,
            "longitude": longitude,
            "pole": self.text([f"P{light_id // 4}"] * 5 + [""]),
            "lumens": self.pick([0, -1, 3900, 17300]),
            "wattage": self.pick([39, 70, 70, 100, 150, 1500, 0, -1]),
            "comments": self.pick(TEXTS),
            "bracket_type": self.pick(["ARM", "WALL"]),
            "banners": None,
            "circuit": self.text(circuits),
        }

    def lights(self) -> list[dict]:
        ids = iter(self.random.sample(range(-30, 1500, 3), 60 * len(STREET_STARTS)))
        unknown_circuits = ["", "7", "21", "21 ", " 1"]
        lights = []
        for street, (latitude, longitude) in enumerate(STREET_STARTS):
            circuits = unknown_circuits * (street * 6 or 1) + (
                ["21B4", "03F1", "2 X", "😀é1"] if street < 5 else []
            )
            for _ in range(60):
                lights.append(self.light(next(ids), latitude, longitude, circuits))
                step_m = (
                    self.random.choice([0, 1.7, 2.9, 3.1, 11, 17, 23, 31, 49, 51])
                    + self.random.random() / 20
                )
                latitude = (
                    min(latitude + step_m * 0.6 / 111_195, 90.0)
                    if step_m > 1
                    else latitude
                )
                delta_lon = (
                    step_m * 0.8 / 111_195 / max(math.cos(math.radians(latitude)), 1e-6)
                    if step_m > 1
                    else 0
                )
                longitude = (
                    (longitude + delta_lon + 180) % 360 - 180
                    if delta_lon
                    else longitude
                )
        return lights

    def edited(self, lights: list[dict]) -> list[dict]:
        """Return another snapshot of the lights, with some rows dropped and some column values changed."""

        def perturb(light: dict) -> dict:
            columns = self.random.sample(INVENTORY.names, self.pick([0, 0, 2], 0))
            changes = {name: self.random.choice(lights)[name] for name in columns}
            if self.random.random() < 0.05:
                changes["object_id_1"] = self.random.randrange(2000, 2050)
            return light | changes

        return [
            perturb(light)
            for light in self.random.sample(lights, len(lights) * 9 // 10)
        ]

    def export_lines(self, lights: list[dict]) -> list[tuple]:
        raw_lines = [
            "",
            " ",
            "," * 19,
            ",".join(['""'] * 20),
            "," * 18,
            "," * 20,
            "#" + "," * 19,
        ]
        for light in lights:
            values = list(light.values())
            if self.random.random() < 0.3:
                values[self.random.randrange(len(values))] = self.random.choice(
                    BAD_FIELDS
                )
            raw_lines.append(csv_line(values))
        files = {
            "a.csv": raw_lines[::2],
            "b.csv": raw_lines[1::2],
            "header_only.csv": [],
        }
        lines = [
            (file_name, line_number, text)
            for file_name, body in files.items()
            for line_number, text in enumerate([csv_line(INVENTORY.names), *body], 1)
        ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]
