"""Tests for the views that analysts query."""

import pytest

from duskwatt.operators.staging import SELECT_LISTS
from duskwatt.plans.extracts import build_raw_rows
from duskwatt.plans.layers import publish_layers
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.sources.tables import folder_sources
from duskwatt.sources.warehouse import INTERMEDIATE, RAW
from tests.compare import row_counts
from tests.town import light


def published(warehouse, folder, rules=DEFAULT_RULES):
    for name in SELECT_LISTS:
        warehouse.table(RAW, name).recreate(
            build_raw_rows(folder_sources(warehouse.spark, folder), name, rules)
        )
    return publish_layers(warehouse, rules)


@pytest.mark.parametrize(
    "rules",
    [DEFAULT_RULES, Rules(None, "Active", ("Rental Light", "It's"), 0.2, False)],
)
def test_intermediate_views_match_model_dataframes(warehouse, odd_dir, rules):
    model = published(warehouse, odd_dir, rules)
    expected_by_view = {
        "connection_info": model.connection_info,
        "darkness_monthly": model.darkness(),
        "rental_monthly_kwh": model.rental_monthly_kwh(),
        "street_monthly_kwh": model.street_monthly_kwh(),
    }
    for name, expected_df in expected_by_view.items():
        view_df = warehouse.read(INTERMEDIATE, name)
        assert (view_df.dtypes, row_counts(view_df)) == (
            expected_df.dtypes,
            row_counts(expected_df),
        )
