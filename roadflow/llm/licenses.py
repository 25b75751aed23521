"""License detection using ordered signature rules, implemented entirely with column expressions.

Rules are defined in ``license_rules.txt``. A rule's regex runs only on texts that contain all of its keywords, so
most texts skip regex matching. When detections overlap, the higher priority takes precedence. At equal priority,
a detection suppresses any that it contains, so "GNU Lesser General Public License" is not also labeled as
"General Public License".
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode_outer,
    forall,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roadflow.llm.words import NON_ALPHANUMERIC
from roadflow.operators.frames import with_column_evaluated_once

# Confidence score for each rule kind, ordered from lowest to highest priority.
CONFIDENCE = {
    "hint": 0.4,
    "name": 0.7,
    "version": 0.85,
    "wording": 0.95,
    "identifier": 1.0,
    "denial": 0.0,
}

_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:v|v |ver |version )?",
    " GAP": "(?: [^ ]+){0,8}?",
    "WORD": "[^ ]+",
}
_RULES_SCHEMA = "array<struct<label:string,kind:string,keywords:array<string>,pattern:string,number:int,priority:int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` matches whole words in lowercased text with punctuation collapsed to one space."""

    label: str | None
    kind: str
    keywords: tuple[str, ...]
    pattern: str


def standard_rules() -> list[Rule]:
    rules, kind = [], None
    for line in (
        (files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, pattern = (field.strip() for field in line.split(";"))
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(
                Rule(
                    None if kind == "denial" else label,
                    kind,
                    tuple(keywords.split()),
                    pattern,
                )
            )
    return rules


def scan_licenses(
    documents_df: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Detect licenses and return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` per document.

    ``detections`` lists every match with its zero-based ``start`` and ``stop`` word offsets, ``rule`` index,
    ``label`` and ``is_suppressed`` flag. If two detections have the same priority and span, the earlier rule takes
    precedence. ``labels`` and ``score`` use only unsuppressed detections; the score is their highest confidence, or
    0 if there are none. Only the detections are shuffled, not the texts.

    Null and empty texts have no words. Rows are deduplicated by id and text, a null id is treated like any other
    id, and other columns are ignored.
    """
    words = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(f"[^{NON_ALPHANUMERIC}]+"), 0
    )
    texts_df = documents_df.select("doc_id", xxhash64("text").alias("version"), "text")
    detections_df = _match_rules(
        with_column_evaluated_once(texts_df, "words", words),
        standard_rules() if rules is None else rules,
    )
    flagged_df = (
        detections_df.repartition("doc_id", "version")
        .distinct()
        .withColumn("is_suppressed", _is_suppressed())
    )
    detection = when(
        col("rule").isNotNull(),
        struct("start", "stop", "rule", "label", "is_suppressed"),
    )
    is_unsuppressed = ~col("is_suppressed")
    confidence = get(lit(list(CONFIDENCE.values())), "priority")
    return (
        flagged_df.groupBy("doc_id", "version", "n_words")
        .agg(
            sort_array(collect_list(detection)).alias("detections"),
            sort_array(collect_set(when(is_unsuppressed, col("label")))).alias(
                "labels"
            ),
            coalesce(F.max(when(is_unsuppressed, confidence)), lit(0.0)).alias("score"),
        )
        .drop("version")
    )


def _match_rules(texts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match in each text's ``words``, or one row with a null rule if nothing matches."""
    priorities = list(CONFIDENCE)
    whole_word_pattern = "(?<![^ ])(?:{})(?![^ ])".format
    rule_records = [
        asdict(rule)
        | {
            "pattern": whole_word_pattern(rule.pattern),
            "number": rule_idx,
            "priority": priorities.index(rule.kind),
        }
        for rule_idx, rule in enumerate(rules)
    ]
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def matches_rule(rule: Column) -> Column:
        has_all_keywords = forall(
            rule["keywords"], lambda keyword: array_contains("keywords", keyword)
        )
        return has_all_keywords & regexp_like("plain", rule["pattern"])

    def find_marker_indices(marker: str) -> Column:
        return array_compact(
            transform("marked", lambda word, idx: when(word.contains(marker), idx))
        )

    has_keywords = size("keywords") > 0
    return (
        texts_df.withColumn(
            "keywords",
            array_intersect("words", _nested_literal(keywords, "array<string>")),
        )
        .withColumn("plain", when(has_keywords, array_join("words", " ")))
        .withColumn("n_words", size("words").cast("long"))
        .withColumn(
            "match",
            explode_outer(
                when(
                    has_keywords,
                    F.filter(
                        _nested_literal(rule_records, _RULES_SCHEMA), matches_rule
                    ),
                )
            ),
        )
        .withColumn(
            "marked",
            split(regexp_replace("plain", col("match.pattern"), lit("<$0>")), " "),
        )
        .withColumn(
            "ends",
            explode_outer(
                arrays_zip(
                    find_marker_indices("<").alias("first"),
                    find_marker_indices(">").alias("last"),
                )
            ),
        )
        .select(
            "doc_id",
            "version",
            "n_words",
            col("ends.first").alias("start"),
            (col("ends.last") + 1).alias("stop"),
            col("match.number").alias("rule"),
            "match.label",
            "match.priority",
        )
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a literal column from nested data. Spark evaluates it once through constant folding."""
    return from_json(lit(json.dumps(value)), data_type)


def _is_suppressed() -> Column:
    """Flag detections that overlap a higher-priority one or lie within an equal-priority one, in two window passes."""
    start = col("start")
    stop = col("stop")
    priority = col("priority")
    doc_window = Window.partitionBy("doc_id", "version").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_window = doc_window.orderBy(start, stop.desc(), "rule")
    following_window = doc_window.orderBy(start.desc(), stop, desc("rule"))
    suppressed_by_priority = [
        (F.max(when(priority == level, stop)).over(preceding_window) >= stop)
        | (F.max(when(priority > level, stop)).over(preceding_window) > start)
        | (F.min(when(priority > level, start)).over(following_window) < stop)
        for level in range(len(CONFIDENCE))
    ]
    return coalesce(get(array(*suppressed_by_priority), priority), lit(False))
