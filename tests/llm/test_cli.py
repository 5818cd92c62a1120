"""End-to-end test of the CLI commands, from crawled pages to training sequences."""

from collections import Counter

from duskwatt.llm import cli
from tests.llm.texts import prose, projected_row_counts


def test_cli_converts_web_archives_to_training_sequences(
    spark, pages_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_command(command, input_dir, *options):
        cli.main(
            [command, str(tmp_path / input_dir), str(tmp_path / command), *options]
        )
        return str(tmp_path / command)

    pages = [(n, f"https://site{n}.test/", f"<p>{prose(n % 2, 60)}") for n in range(3)]
    pages_of(pages).write.parquet(str(tmp_path / "pages"))
    run_command("archive", "pages")
    assert projected_row_counts(
        spark.read.parquet(run_command("unarchive", "archive")), "*"
    ) == Counter(pages)

    (tmp_path / "rules.csv").write_text("host,path,verdict\nsite1.test,/,block\n")
    verdicts_df = spark.read.parquet(
        run_command("urls", "unarchive", "--rules", str(tmp_path / "rules.csv"))
    )
    assert set(projected_row_counts(verdicts_df, "page_id", "verdict")) == {
        (0, "allow"),
        (1, "block"),
        (2, "allow"),
    }

    run_command("extract", "unarchive")
    docs_df = spark.read.parquet(run_command("exact", "extract"))
    assert set(projected_row_counts(docs_df, "doc_id", "text")) == {
        (0, prose(0, 60)),
        (1, prose(1, 60)),
    }
    total_tokens = sum(
        row.n_tokens + 1
        for row in spark.read.parquet(run_command("encode", "exact")).collect()
    )
    (sequence,) = spark.read.parquet(
        run_command("pack", "exact", "--length", "1000")
    ).collect()
    assert (sequence.n_tokens, len(sequence.ids)) == (total_tokens, 4000)
