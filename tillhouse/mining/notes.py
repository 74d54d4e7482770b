"""Cluster warehouse notes that match no keyword rule into themes.

Existing adjustment types are defined by keyword rules, so themes take the same form: each note is
assigned to whichever of its word stems occurs on the most unclassified lines. The number of themes
depends on the data, and a theme can be adopted by adding its spellings to `BusinessRules`. Stems
with the same consonant key are treated as spelling variants, and a theme that is only a misspelling
of an existing keyword proposes that keyword's type.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import rules
from tillhouse.functions.numbers import sum_units
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Fallback themes that propose no type: lines with no words, lines whose text appears at least as
# often as the name of a sold product, and notes whose keyword is too rare.
NO_NOTE = "(no note)"
PRODUCT_NAME = "(product name)"
RARE = "(rare)"

TERMS_PER_THEME = 5

_METRIC_COLUMNS = ("line_count", "units_added", "units_removed")


def note_themes(
    lines: DataFrame, min_share: float = 0.01, min_lines: int = 3
) -> DataFrame:
    """Return one row per `theme` for the cleaned lines that default to 'Warehouse Adjustment'.

    To propose a type, a keyword must cover at least `min_share` of these lines and at least
    `min_lines` lines. Each row has the theme's most frequent note and terms, and its stock
    movements. Line counts sum to the total number of unclassified lines.
    """
    notes = materialize(_normalize_spelling(materialize(_unclassified_notes(lines))))
    total_lines = notes.agg(sum_units("line_count")).first()[0]
    terms = notes.where(~F.col("is_name")).withColumn("term", F.explode("terms"))
    with_keyword = materialize(notes.join(_select_keywords(terms), "note", "left"))
    frequent_keywords = (
        with_keyword.groupBy("keyword")
        .agg(
            (F.sum("line_count") >= max(min_lines, min_share * total_lines)).alias(
                "is_popular"
            )
        )
        .where("is_popular")
    )
    theme = (
        F.when(F.size("terms") == 0, NO_NOTE)
        .when(F.col("is_name"), PRODUCT_NAME)
        .when(F.col("is_popular"), F.col("keyword"))
        .otherwise(RARE)
    )
    themed_notes = lookup(with_keyword, frequent_keywords, "keyword").withColumn(
        "theme", theme
    )
    summary = themed_notes.groupBy("theme").agg(
        F.min_by("note", F.struct(-F.col("line_count"), "note")).alias("typical_note"),
        F.count("*").alias("distinct_notes"),
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
    )
    is_proposal = ~F.col("theme").isin(NO_NOTE, PRODUCT_NAME, RARE)
    title = F.initcap(F.array_join(_tokenize("typical_note"), " "))
    # Skip short keywords, whose consonant keys collide with other words (LOST, LIST, LAST).
    existing_type = F.coalesce(
        *(
            F.when(
                _consonant_key(F.col("theme")) == _consonant_key(F.lit(keyword)),
                type_name,
            )
            for keyword, type_name in rules.NOTE_KEYWORDS.items()
            if len(keyword) > 4
        )
    )
    return summary.join(_top_terms(themed_notes), "theme", "left").select(
        "theme",
        F.when(is_proposal, F.coalesce(existing_type, title)).alias("proposed_type"),
        (is_proposal & existing_type.isNull()).alias("is_new_type"),
        "top_terms",
        "typical_note",
        "distinct_notes",
        *_METRIC_COLUMNS,
        (F.col("line_count") / total_lines).alias("line_share"),
    )


def _unclassified_notes(lines: DataFrame) -> DataFrame:
    is_unclassified = rules.is_adjustment() & (
        rules.adjustment_type() == rules.OTHER_ADJUSTMENT_TYPE
    )
    quantity, note = F.col("quantity"), F.col("note")
    return (
        lines.where(is_unclassified | rules.is_priced())
        .groupBy(F.col("description").alias("note"))
        .agg(
            (2 * F.count_if(rules.is_priced()) >= F.count("*")).alias("is_name"),
            F.count_if(~rules.is_priced()).alias("line_count"),
            sum_units(quantity, ~rules.is_priced() & (quantity > 0)).alias(
                "units_added"
            ),
            sum_units(-quantity, ~rules.is_priced() & (quantity < 0)).alias(
                "units_removed"
            ),
        )
        .where(F.col("line_count") > 0)
        .withColumn(
            "terms",
            _extract_stems(
                F.when(note == rules.UNKNOWN_DESCRIPTION, "").otherwise(note)
            ),
        )
    )


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\p{L}{2,}"), 0)


def _extract_stems(text: Column) -> Column:
    """Return distinct English word stems, excluding stop words. Each is a substring of `text`."""
    stop_words = " ".join(StopWordsRemover.loadDefaultStopWords("english")).upper()
    words = F.array_except(_tokenize(text), F.split(F.lit(stop_words), " "))
    return F.array_distinct(
        F.transform(
            words,
            lambda word: F.regexp_replace(word, r"(?<=.{4})(?:ING|ED|ES|E|S)$", ""),
        )
    )


def _consonant_key(stem: Column) -> Column:
    """Build a fuzzy match key that tolerates most misspellings and abbreviations.

    For example, DAMAG, DAMMAG and DMGD all map to DMG.
    """
    without_suffix = F.regexp_replace(stem, "^([^AEIOU]{3,})[DS]$", "$1")
    without_repeats = F.regexp_replace(without_suffix, r"(.)\1+", "$1")
    key = F.regexp_replace(without_repeats, "(?<=.)[AEIOU]", "")
    return F.when(F.length(key) > 2, key).otherwise(stem)


def _normalize_spelling(notes: DataFrame) -> DataFrame:
    """Replace each term with the most frequent term that has the same consonant key."""
    terms = notes.select(
        "note", "line_count", "is_name", F.explode("terms").alias("term")
    )
    terms = terms.withColumn("consonants", _consonant_key(F.col("term")))
    canonical_spellings = (
        terms.groupBy("consonants", "term")
        .agg(sum_units("line_count", ~F.col("is_name")).alias("lines"))
        .groupBy("consonants")
        .agg(F.min_by("term", F.struct(-F.col("lines"), "term")).alias("usual"))
    )
    canonical_terms = (
        lookup(terms, canonical_spellings, "consonants")
        .groupBy("note")
        .agg(F.collect_set("usual"))
    )
    with_canonical_terms = notes.join(
        canonical_terms.toDF("note", "usual"), "note", "left"
    )
    return with_canonical_terms.withColumn("terms", F.coalesce("usual", "terms")).drop(
        "usual"
    )


def _select_keywords(terms: DataFrame) -> DataFrame:
    """Select each note's term with the highest overall line count as its keyword.

    Ties go to the longest term, which is the least likely to cause false matches as a rule.
    """
    term_counts = terms.groupBy("term").agg(F.sum("line_count").alias("reach"))
    keyword = F.min_by("term", F.struct(-F.col("reach"), -F.length("term"), "term"))
    return (
        lookup(terms, term_counts, "term").groupBy("note").agg(keyword.alias("keyword"))
    )


def _top_terms(themed_notes: DataFrame) -> DataFrame:
    frequency_window = Window.partitionBy("theme").orderBy(F.desc("lines"), "term")
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return (
        themed_notes.select("theme", "line_count", F.explode("terms").alias("term"))
        .groupBy("theme", "term")
        .agg(F.sum("line_count").alias("lines"))
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") <= TERMS_PER_THEME)
        .groupBy("theme")
        .agg(F.array_join(sorted_terms, ", ").alias("top_terms"))
    )
