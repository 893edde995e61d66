"""License detection with prioritized signature rules. The scan is a single Spark SQL projection with no shuffle.

A keyword prefilter selects the candidate rules for each text, so most texts are never matched against a rule's
pattern. Overlapping matches are then resolved by containment and priority.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.license_rules import RULES, Rule
from clicksieve.llm.rows import pack_rows, unpack_rows
from clicksieve.llm.text import ascii_lower, text_or_empty

# Digits, lower-case letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# As above, excluding Latin-1 symbols, general and East Asian punctuation, the trademark and minus signs, and the BOM.
NOTICE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u2122\u2212\u3000-\u303F\uFEFF-\uFF0F\uFF1A-\uFF20]+"

_SPDX_TAG = "spdx-license-identifier"
# Shorthand used in license notices, as (required substring, pattern, replacement).
_SHORTHAND_EXPANSIONS = (
    (
        _SPDX_TAG,
        rf"(?:{_SPDX_TAG}|\G(?!\A))[^\n]{{1,80}}?[ )](?:or|and)[ (]",
        f"$0{_SPDX_TAG} ",
    ),
    ("+", r"(?<=\d)\+(?!\w)", " or later "),
)


def literal_words(text: Column) -> Column:
    """Tokenize text into words, with no normalization other than lowercasing ASCII letters."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def notice_words(text: Column) -> Column:
    """Tokenize text into words, expanding the shorthand used in license notices.

    Typographic quotes, dashes and spaces also separate words. A plus after a version expands to "or later", and the
    tag of an SPDX expression is repeated before each license that follows ``OR`` or ``AND``.
    """

    def make_expander(
        trigger: str, pattern: str, replacement: str
    ) -> Callable[[Column], Column]:
        return lambda text: F.when(
            text.contains(trigger), F.regexp_replace(text, pattern, replacement)
        ).otherwise(text)

    text = ascii_lower(text)
    for expansion in _SHORTHAND_EXPANSIONS:
        text = _let(text, make_expander(*expansion))
    return F.regexp_extract_all(text, F.lit(NOTICE_WORD_PATTERN), 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Otherwise Spark inlines it into lambdas and recomputes it per element."""
    return F.transform(F.array(value), body)[0]


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the indices of the rules that have at least one keyword in ``words``."""
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[keyword].append(rule_id)
    matched_keywords = F.array_intersect(
        words, _json_literal(list(rule_ids_by_keyword), "array<string>")
    )
    keyword_index = _json_literal(rule_ids_by_keyword, "map<string, array<int>>")
    return F.array_distinct(
        F.flatten(F.transform(matched_keywords, lambda keyword: keyword_index[keyword]))
    )


def _places(words: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(words, lambda word, index: F.when(predicate(word), index))
    )


def _find_rule_matches(line: Column, rule_id: Column, rule: Column) -> Column:
    """Return a rule's matches as word spans. Brackets cannot occur in words, so they are safe as match delimiters."""

    def extract_spans(marked_words: Column) -> Column:
        return F.zip_with(
            _places(marked_words, lambda word: word.startswith("[")),
            _places(marked_words, lambda word: word.endswith("]")),
            lambda first, last: F.struct(
                first.cast("bigint").alias("first_word"),
                last.cast("bigint").alias("last_word"),
                rule_id.alias("rule"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    marked_words = F.split(
        F.trim(F.regexp_replace(line, rule["pattern"], F.lit(" [$1]"))), " "
    )
    return F.when(
        F.regexp_like(line, rule["pattern"]), _let(marked_words, extract_spans)
    )


def _find_all_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the candidate rules, sorted by start position."""
    rule_table = [
        {**rule._asdict(), "pattern": f" ({rule.pattern})(?= )"} for rule in rules
    ]
    rule_table = _json_literal(
        rule_table, "array<struct<label string, pattern string, confidence double>>"
    )

    def apply_rules(rule_ids: Column) -> Column:
        line = F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" "))
        matches = _let(
            line,
            lambda line: F.transform(
                rule_ids, lambda i: _find_rule_matches(line, i, rule_table[i])
            ),
        )
        return F.when(
            F.size(rule_ids) > 0, F.sort_array(F.flatten(F.array_compact(matches)))
        ).otherwise(F.array())

    return _let(_candidate_rules(words, rules), apply_rules)


def _encloses(outer: Column, inner: Column) -> Column:
    covers = (outer["first_word"] <= inner["first_word"]) & (
        inner["last_word"] <= outer["last_word"]
    )
    return covers & (
        outer["last_word"] - outer["first_word"]
        > inner["last_word"] - inner["first_word"]
    )


def _outranks(rival: Column, found: Column) -> Column:
    overlaps = (rival["first_word"] <= found["last_word"]) & (
        found["first_word"] <= rival["last_word"]
    )
    return overlaps & (rival["rule"] < found["rule"])


def _max_overlap_distance(matches: Column) -> Column:
    """Bound the index distance between overlapping sorted matches, so that long lists resolve in linear time."""

    def has_no_overlap(distance: Column) -> Column:
        shifted = F.slice(matches, distance + 1, F.size(matches))
        overlaps = F.zip_with(
            matches,
            shifted,
            lambda found, other: other["first_word"] <= found["last_word"],
        )
        return ~F.exists(overlaps, lambda overlap: overlap.eqNullSafe(True))

    exponents = F.sequence(F.lit(0), F.ceil(F.log2(F.size(matches) + 1)).cast("int"))
    return F.array_min(
        F.filter(
            F.transform(exponents, lambda power: F.pow(2, power).cast("int")),
            has_no_overlap,
        )
    )


def _resolve_overlaps(
    matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Filter the sorted matches, dropping any that an overlapping match suppresses."""

    def filter_matches(matches: Column, radius: Column) -> Column:
        def should_keep(found: Column, index: Column) -> Column:
            neighbors = F.sequence(
                F.greatest(index - radius, F.lit(0)),
                F.least(index + radius, F.size(matches) - 1),
            )
            return ~F.exists(neighbors, lambda i: suppresses(matches[i], found))

        return F.filter(matches, should_keep)

    return _let(
        matches,
        lambda matches: _let(
            _max_overlap_distance(matches),
            lambda radius: filter_matches(matches, radius),
        ),
    )


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    split: Callable[[Column], Column] = notice_words,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``detections``, ``licenses`` and ``score``, using ``split`` as the tokenizer.

    ``matches`` lists every match of every rule: ``first_word`` and ``last_word`` (zero-based), the ``rule`` index,
    ``label`` and ``confidence``. ``detections`` holds the matches left after overlap resolution, which first drops
    matches contained in a longer one (such as "CC BY-NC" in "CC BY-NC-SA"), then those that overlap a remaining match
    of an earlier rule. ``licenses`` holds the sorted, distinct labels of the detections, and ``score`` their highest
    confidence, or zero if there are none.

    Null text is treated as empty, and long texts are not truncated. Results depend only on each row's text, so ids may
    be null or duplicated. Input columns that share a name with an output are replaced. Empty input gives empty output.
    """
    words = split(text_or_empty())

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _find_all_matches(words, rules).alias("matches"),
        )

    # A generator keeps Spark from repeating the scan for each column and filter that uses its result.
    scanned_df = pack_rows(
        documents, scan=F.explode(F.transform(F.array(words), scan))
    ).select("row", "scan.*")
    scanned_df = scanned_df.withColumn(
        "detections",
        _resolve_overlaps(_resolve_overlaps(F.col("matches"), _encloses), _outranks),
    )
    summary_cols = {
        "licenses": F.array_sort(F.array_distinct("detections.label")),
        "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
    }
    return unpack_rows(
        scanned_df.withColumns(summary_cols),
        "n_words",
        "matches",
        "detections",
        *summary_cols,
    )
