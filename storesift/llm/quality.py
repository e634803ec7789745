"""Quality rules kept as a ledger, in built-in expressions only.

Reading the texts is the expensive part, so `build_ledger` does it once and records each
document's measurements and one failure bit per rule. A `Policy` is a mask over those bits.
Trying another policy, or asking what each rule costs, then needs only the ledger.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.llm.corpus import pack_rows, unpack_rows
from storesift.llm.words import WHITESPACE_WORD_PATTERN
from storesift.operators.rows import with_columns_no_pushdown

WINDOW_WORDS = 3
INSULTS = ["idiot", "imbecile", "jerk", "loser", "moron", "scum", "stupid"]

# Each rule's condition for failing. Its place here is its bit in stored ledgers, so only append.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 15 * n_words",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "duplicate_line_text": "100 * dup_line_chars > 30 * word_chars",
    "unfinished": "NOT ends_sentence",
    "insulting": "n_insults > 1",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A numbered choice of the rules that a document has to pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown quality rules: {', '.join(unknown)}")

    @property
    def mask(self) -> int:
        """The failure bits that reject a document."""
        return sum(rule_bit(rule) for rule in set(self.rules))


MINIMAL = QualityPolicy(1, ("too_short", "repetitive"))
STANDARD = QualityPolicy(
    2,
    (
        *MINIMAL.rules,
        "symbol_heavy",
        "shouting",
        "odd_word_length",
        "duplicate_line_text",
    ),
)
STRICT = QualityPolicy(
    3, (*STANDARD.rules, "duplicate_lines", "unfinished", "insulting")
)


def rule_bit(rule: str) -> int:
    """The value of a rule's bit in `failure_bits`."""
    return 1 << list(RULES).index(rule)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add each text's measurements and its `failure_bits`, without a shuffle.

    The measurements are
      n_words, word_chars   words between ASCII white space, and the code points in them
      n_symbols, n_capitals characters of `#*$%&|<>`, and of A to Z
      n_lines               lines that hold a word
      n_dup_lines           those that equal an earlier line, with `dup_line_chars` code points
      n_repeat_words        words in three-word windows that the text holds twice or more
      n_insults             different words of `INSULTS`
      ends_sentence         whether the last word ends in closing punctuation

    Each row is judged alone, so ids may be null or repeated. A null text is empty: it measures
    zero and is too short. No rows give no rows. Input columns of the added names are replaced.
    """
    measures = _quality_metrics()
    split = _tokenize_documents(pack_rows(docs)).withColumns(measures)
    measured = with_columns_no_pushdown(split, measured=F.struct(*measures)).select(
        "row", "measured.*"
    )
    failures = (
        F.expr(fails).cast("bigint") * rule_bit(rule) for rule, fails in RULES.items()
    )
    columns = {name: F.col(name) for name in measures}
    return unpack_rows(measured, **columns, failure_bits=sum(failures))


def passes_policy(policy: QualityPolicy) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failure_bits").bitwiseAND(policy.mask) == 0


def apply_policy(ledger: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add `kept`, the `policy_version`, and in `rejected_by` the failed rules, comma-joined."""
    failed = [
        F.when(_has_rule_bit("failure_bits", rule), rule) for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": passes_policy(policy),
            "policy_version": F.lit(policy.version),
            "rejected_by": F.concat_ws(",", *failed),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """What each rule does under a policy: one row per `rule`, even for an empty ledger.

    `failed_docs` fail the rule. `decided_docs`, with `decided_words` words, fail no other rule
    of the policy: dropping an `enforced` rule would keep them, and adding any other would reject
    them. `implied_bits` are the failures that all of the failed documents share.
    """
    patterns = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def ablation(rule: str) -> Column:
        failed = _has_rule_bit("failure_bits", rule)
        others = F.col("failure_bits").bitwiseAND(policy.mask & ~rule_bit(rule))
        return F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            _sum_where("docs", failed).alias("failed_docs"),
            _sum_where("docs", failed & (others == 0)).alias("decided_docs"),
            _sum_where("words", failed & (others == 0)).alias("decided_words"),
            F.bit_and(F.when(failed, F.col("failure_bits"))).alias("implied_bits"),
        )

    return patterns.agg(F.array(*map(ablation, RULES)).alias("rules")).select(
        F.inline("rules")
    )


def _has_rule_bit(bits: str, rule: str) -> Column:
    return F.col(bits).bitwiseAND(rule_bit(rule)) != 0


def _sum_where(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def _tokenize_documents(rows: DataFrame) -> DataFrame:
    """Add the `text`, its `words` and `lines`, and in `suspects` the windows that may repeat.

    Sorting numbers is far cheaper than sorting strings. So each window is first sorted as its
    hash above its position, and only those that share a hash are spelt out and sorted again.
    """
    words = F.col("words")

    def hashed(first: Column, start: Column) -> Column:
        window = F.hash(
            first, *(words[start + step] for step in range(1, WINDOW_WORDS))
        )
        return F.shiftleft(window.cast("bigint"), 32).bitwiseOR(start)

    def spelt_out(window: Column) -> Column:
        start = window.bitwiseAND(2**32 - 1).cast("int")
        spelling = F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return F.struct(spelling.alias("spelling"), start.alias("start"))

    firsts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    sharing_a_hash = _filter_adjacent_duplicates(
        "hashed", lambda window: F.shiftright(window, 32)
    )
    return (
        rows.withColumn("text", F.coalesce("row.text", F.lit("")))
        .withColumn(
            "words", F.regexp_extract_all("text", F.lit(WHITESPACE_WORD_PATTERN), 0)
        )
        .withColumn("hashed", F.sort_array(F.transform(firsts, hashed)))
        .withColumn("suspects", F.sort_array(F.transform(sharing_a_hash, spelt_out)))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
        )
    )


def _quality_metrics() -> dict[str, Column]:
    repeated = _filter_adjacent_duplicates(
        "suspects", lambda window: window["spelling"]
    )
    covered = F.transform(
        repeated,
        lambda window: F.sequence(
            window["start"], window["start"] + (WINDOW_WORDS - 1)
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": _total_length(F.col("words")),
        "n_symbols": _count_ascii_chars("[#*$%&|<>]"),
        "n_capitals": _count_ascii_chars("[A-Z]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "dup_line_chars": _total_length(F.col("lines"))
        - _total_length(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(covered))),
        "n_insults": F.size(F.array_intersect("words", F.lit(INSULTS))),
    }
    last_word = F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(""))
    ends_sentence = F.right(last_word, F.lit(1)).isin(*".!?\"')”。")
    return {name: count.cast("bigint") for name, count in counts.items()} | {
        "ends_sentence": ends_sentence
    }


def _filter_adjacent_duplicates(items: str, key: Callable[[Column], Column]) -> Column:
    def has_twin(item: Column, index: Column) -> Column:
        return key(item).isin(
            key(F.get(items, index - 1)), key(F.get(items, index + 1))
        )

    return F.filter(items, has_twin)


def _total_length(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _count_ascii_chars(characters: str) -> Column:
    return F.octet_length("text") - F.octet_length(
        F.regexp_replace("text", characters, "")
    )
