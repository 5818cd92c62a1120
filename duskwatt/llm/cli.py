"""Command-line interface for the corpus operators. Each command reads a folder and writes its output to a new one."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from duskwatt.llm.bpe import decode_documents, encode_documents
from duskwatt.llm.exact_dedup import drop_exact_duplicates
from duskwatt.llm.html_text import extract_main_text
from duskwatt.llm.near_dedup import drop_near_duplicates
from duskwatt.llm.packing import assemble_sequences, pack_documents
from duskwatt.llm.quality import drop_low_quality
from duskwatt.llm.repeats import remove_repeats
from duskwatt.llm.secret_scan import scan_secrets
from duskwatt.llm.superminhash import Similarity
from duskwatt.llm.url_filter import RULE_SCHEMA, classify_urls
from duskwatt.llm.warc import extract_pages, read_archives, write_archives
from duskwatt.session import start_session
from duskwatt.sources.scratch import release_scratch


def _urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Classify each page by matching its URL and aliases against the filter rules."""
    spark = pages.sparkSession
    rules = spark.read.csv(
        options.rules, RULE_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return classify_urls(
        pages,
        rules,
        spark.read.parquet(options.redirects) if options.redirects else None,
    )


def _extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Extract the main text of each page as a document."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop documents below the quality probability threshold."""
    return drop_low_quality(docs, min_probability=options.min_probability)


def _exact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop exact duplicates, keeping one document per group."""
    return drop_exact_duplicates(docs)


def _near(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop near duplicates, keeping one document per group."""
    return drop_near_duplicates(docs, Similarity(options.width, options.percent))


def _repeats(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove repeated passages from all documents."""
    return remove_repeats(docs, options.length).selectExpr(
        "doc_id", "make_valid_utf8(string(kept)) AS text", "spans"
    )


def _redact(docs: DataFrame, options: Namespace) -> DataFrame:
    """Replace each detected secret with a redaction marker."""
    return scan_secrets(docs, options.owner, options.repository).redacted()


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode text as token ids."""
    return encode_documents(docs, options.tokenizer)


def _decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Decode token ids to text."""
    return decode_documents(encoded, options.tokenizer)


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    """Tokenize and pack documents into padded training sequences."""
    segments_df = pack_documents(
        docs, options.length, options.end_id, options.tokenizer
    )
    return assemble_sequences(segments_df, options.length, options.pad_id)


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Write pages to WARC files."""
    write_archives(spark.read.parquet(options.source), options.target)


def _unarchive(spark: SparkSession, options: Namespace) -> None:
    """Extract pages from WARC files."""
    extract_pages(read_archives(spark, options.source)).write.parquet(options.target)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m duskwatt.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, description: str, **defaults
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(action=action)
        command.add_argument("source", help="file or folder to read")
        command.add_argument("target", help="new folder to write")
        for option, value in defaults.items():
            arg_type = str if value is None else type(value)
            command.add_argument(
                f"--{option.replace('_', '-')}",
                type=arg_type,
                default=value,
                help=f"default: {value}",
            )
        return command

    def add_step(
        name: str, transform: Callable[[DataFrame, Namespace], DataFrame], **defaults
    ) -> ArgumentParser:
        def run_step(spark: SparkSession, options: Namespace) -> None:
            transform(spark.read.parquet(options.source), options).write.parquet(
                options.target
            )

        return add_command(name, run_step, getdoc(transform), **defaults)

    add_command("archive", _archive, getdoc(_archive))
    add_command("unarchive", _unarchive, getdoc(_unarchive))
    add_step("urls", _urls, redirects=None).add_argument(
        "--rules", required=True, help="CSV of host,path,verdict"
    )
    add_step("extract", _extract)
    add_step("quality", _quality, min_probability=0.5)
    add_step("exact", _exact)
    add_step("near", _near, width=Similarity.width, percent=Similarity.percent)
    add_step("repeats", _repeats, length=200)
    add_step("redact", _redact, owner="source", repository="doc_id")
    add_step("encode", _encode, tokenizer=None)
    add_step("decode", _decode, tokenizer=None)
    add_step("pack", _pack, length=2048, end_id=1, pad_id=0, tokenizer=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = start_session()
    try:
        options.action(spark, options)
    finally:
        release_scratch(spark)
