"""Quality filtering with weak supervision, using only built-in Spark functions.

Rules (labeling functions) evaluate document-level signals and vote good, vote bad or abstain. `label_model` learns the
vote weights from the corpus, and documents are filtered on their posterior probability of being good, so one failed
rule does not force a rejection. A hard filter takes precedence: documents that are too short or mostly repetition are
dropped regardless of the votes.

Null, empty or blank texts have no words, get no votes and fail the hard filter. Identical texts get identical results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.llm.bloom import bloom_anti_join
from duskwatt.llm.columns import (
    WHITESPACE_CHARS,
    evaluate_once,
    content_key,
    select_id_and_text,
    null_to_empty,
)
from duskwatt.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from duskwatt.sources.scratch import materialize

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch, one language per line.
STOP_WORDS = """
the of and to a in is that it for was on with as be by are this at from have not or
der die und den von zu das sich mit auf für des ist im dem nicht ein eine als
de la le et les en un du une que est pour par avec qui dans pas sur au
el y los se las del por con no una para su es al lo
il di che è per non della sono
o e do da em um uma não com os
het een van op te dat zijn voor niet
""".split()


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL conditions on the `with_signals` columns. Abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        label = F.when(F.expr(self.bad), BAD).when(F.expr(self.good), GOOD)
        return F.coalesce(F.when(F.col("n_words") > 0, label), F.lit(ABSTAIN))


# Text in a non-Latin script cannot be expected to contain any of `STOP_WORDS`.
_IS_LATIN = "octet_length(text) < 1.4 * length(text)"

RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "signs", bad="n_signs > 0.15 * word_chars", good="n_signs < 0.08 * word_chars"
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    Rule("exclamations", bad="n_exclamations > 0.15 * n_words"),
    Rule(
        "stop_words",
        bad=f"{_IS_LATIN} AND n_stop_words < 0.06 * n_words",
        good="n_stop_words > 0.15 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentences < 0.01 * n_words",
        good="n_sentences BETWEEN 0.03 * n_words AND 0.25 * n_words",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "vocabulary",
        bad="n_distinct_words < 2 * sqrt(n_words)",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule(
        "repeated_phrases",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words < 0.15 * n_words",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
)


def _trigram_at(start: Column) -> list[Column]:
    words = F.col("words")
    return [words[start], words[start + 1], words[start + 2]]


def _hashed_trigrams() -> Column:
    """Return the trigrams of `words` as sorted bigints: hash in the high 32 bits, start index in the low 32 bits."""
    first_words = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    return F.sort_array(
        F.transform(
            first_words,
            lambda _, start: F.shiftleft(F.xxhash64(*_trigram_at(start)), 32) + start,
        )
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once, in O(n log n) and without a shuffle.

    Only `_hashed_trigrams` entries that share a hash with an adjacent entry are compared as text.
    """

    def find_duplicates(sorted_entries: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                F.get(sorted_entries, i - 1)["text"],
                F.get(sorted_entries, i + 1)["text"],
            )

        return F.filter(sorted_entries, has_adjacent_duplicate)

    def matches_next_hash(i: Column) -> Column:
        return F.shiftright(trigrams[i].bitwiseXOR(trigrams[i + 1]), 32) == 0

    match_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams) - 2), matches_next_hash
    )
    candidates = F.array_distinct(
        F.flatten(
            F.transform(match_indices, lambda i: F.array(trigrams[i], trigrams[i + 1]))
        )
    )
    starts = F.transform(
        candidates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    candidate_texts = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *_trigram_at(i)).alias("text"), i.alias("start")
        ),
    )
    duplicates = evaluate_once(F.sort_array(candidate_texts), find_duplicates)
    covered_indices = F.flatten(
        F.transform(
            duplicates["start"], lambda start: F.array(start, start + 1, start + 2)
        )
    )
    return F.when(
        F.size(trigrams) > 1, F.size(F.array_distinct(covered_indices))
    ).otherwise(0)


def with_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the quality signals used by the rules, each computed over the whole text.

    Lowercase ASCII letters and spaces make up most of a text and belong to no counted character class, so they are
    stripped first and the classes are counted in the remaining `marks` column.
    """
    tokenized = select_id_and_text(docs).withColumns(
        {
            "words": F.array_remove(
                F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " "), ""
            ),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ),
            "marks": F.regexp_replace("text", "[a-z ]+", ""),
        }
    )
    # Use a separate column so the trigrams are sorted by generated code, not by the interpreter that runs lambdas.
    tokenized = tokenized.withColumn("windows", _hashed_trigrams())

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marks", f"[^{char_class}]+", ""))

    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_signs": F.length("marks")
        - count_chars(rf"\p{{L}}{WHITESPACE_CHARS}\p{{M}}\p{{N}}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
        "n_sentences": F.regexp_count(
            "text", F.lit(r"[.!?](?<=[\p{L}\p{N})\"].)(?![^\s\"])")
        ),
    }
    return tokenized.select(
        "doc_id",
        "text",
        *(count.cast("long").alias(name) for name, count in signals.items()),
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> tuple[DataFrame, LabelModel]:
    """Score each document's quality and return the scored rows and the fitted label model.

    Each row has `doc_id`, the signals, `text_key`, `votes`, `p_good`, `base_failed` and `kept`. Texts are read once
    and never shuffled: the model is fitted on, and applied to, the materialized signals.
    """
    votes = F.array([rule.vote() for rule in rules])
    with_votes = materialize(
        with_signals(docs)
        .withColumns({"text_key": content_key("text"), "votes": votes})
        .drop("text")
    )
    model = fit_label_model(with_votes, len(rules))
    n_words = F.col("n_words")
    scored = with_votes.withColumns(
        {
            "p_good": model.probability_good(F.col("votes")),
            "base_failed": (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
        }
    )
    return (
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability)
        ),
        model,
    )


def drop_low_quality(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all columns unchanged."""
    scored, _ = score_quality(docs, **kwargs)
    return bloom_anti_join(
        docs,
        content_key(null_to_empty("text")),
        scored.filter("NOT kept").select("text_key"),
    )
