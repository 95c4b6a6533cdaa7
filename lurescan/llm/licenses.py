"""Licence scans in built-in functions: TF-IDF cosine of headers and licence files to templates, then inheritance.

A header may stand anywhere in a file, so every line and every paragraph is a passage, as is the whole text of a licence
file, and each sentence of any of these. Document frequencies are counted over all files. A passage that lacks all the
heavier terms of every template can't reach the threshold (Bayardo et al., 2007), and only the others are scored, each
distinct passage once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from lurescan.llm.corpus import KEY_COLUMNS, sort_merge_join, select_keyed_texts
from lurescan.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lurescan.llm.storing import materialize
from lurescan.operators.partitioning import lookup_join

UNRECOGNISED = "NOASSERTION"
_TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}++)?"
_BLANK_LINES_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
# The full stop in "v. 2.0" ends no sentence. One-line banners part theirs by a bar or a dash.
_SENTENCE_BREAK_PATTERN = r"""(?<=[.!?;])(?<!\b[vV]\.)["')\]]*+\s++|\s[|–—-]++\s"""
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*|\.lesser)?(\.(txt|md|rst))?\z"
)
_TEXT_KEY_COLUMNS = (*KEY_COLUMNS, "is_license_file")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """``doc_id, path, license, score, origin, license_path`` for each row of files with ``doc_id, path, text``.

    ``templates`` are pairs of a licence and a wording. A file's own licence is that of the best cosine of ``threshold``
    or more; a grant beats a mere reservation of rights, and ties go to the first name. Its ``origin`` is 'header' or
    'license_file'. Other files are 'inherited' from the nearest folder above them that has a licence file, whose best
    one counts, or else are 'none', with a null licence. A licence file that matches nothing is ``UNRECOGNISED``, and
    passes that on. Null texts are empty, files with a null path inherit nothing, and empty and '.' steps of a path
    are ignored. Repeated rows get the same result.
    """
    steps = F.filter(split("path", "/"), lambda step: ~step.isin("", "."))
    is_license_file = coalesce(
        try_element_at(steps, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    folder = array_join(F.slice(steps, 1, greatest(size(steps) - 1, lit(0))), "/")
    files = select_keyed_texts(
        files,
        col("path"),
        folder.alias("folder"),
        is_license_file.alias("is_license_file"),
    )

    matched = sort_merge_join(
        files.drop("text"), _detect_direct_licenses(files, templates, threshold), "left"
    )
    own = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    matched = materialize(matched.withColumn("license", own), "own-licenses").rows
    has_own = col("license").isNotNull()
    inherited = col("inherited")
    origin = when(col("is_license_file"), "license_file").when(has_own, "header")
    return lookup_join(matched, _resolve_folder_licenses(matched), ["folder"]).select(
        "doc_id",
        "path",
        coalesce("license", inherited["license"]).alias("license"),
        when(has_own, col("score")).otherwise(inherited["score"]).alias("score"),
        origin.when(inherited.isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        when(has_own, col("path")).otherwise(inherited["path"]).alias("license_path"),
    )


def _extract_terms(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _best_match(*more: str) -> Column:
    """The aggregate that picks a match: recognised before unrecognised, a grant first, then by score and name."""
    name = col("license")
    return F.min(
        struct(
            name == UNRECOGNISED,
            name == ALL_RIGHTS_RESERVED,
            -col("score"),
            name,
            *more,
            "score"
        )
    )


def _detect_direct_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """The licence and score of each text that has a matching passage."""
    file_count = files.count()
    frequencies = (
        files.select(explode(array_distinct(_extract_terms("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    frequencies = materialize(
        frequencies.toDF("term", "files"), "term-frequencies"
    ).rows

    def unit_vectors(texts: DataFrame) -> DataFrame:
        counts = (
            texts.select("vector", explode(_extract_terms("text")).alias("term"))
            .groupBy("vector", "term")
            .count()
        )
        known = lookup_join(
            materialize(counts, "term-counts").rows, frequencies, ["term"]
        )
        rarity = 1 + log((1 + file_count) / (1 + coalesce("files", lit(0))))
        weight = (1 + log("count")) * rarity
        length = sqrt(F.sum(weight**2).over(Window.partitionBy("vector")))
        return known.select("vector", "term", (weight / length).alias("weight"))

    names, wordings = (lit(list(column)) for column in zip(*templates))
    numbered = files.sparkSession.range(0, 1, 1, 1).select(
        posexplode(wordings).alias("vector", "text")
    )
    wanted = materialize(
        unit_vectors(numbered).toDF("template", "term", "template_weight"),
        "template-vectors",
    ).rows
    passages = materialize(
        _extract_candidate_passages(files, _select_prefilter_terms(wanted, threshold)),
        "passages",
    ).rows

    products = unit_vectors(passages.dropDuplicates(["vector"])).join(
        broadcast(wanted), "term"
    )
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 9)
    cosines = (
        products.groupBy("vector", "template")
        .agg(cosine.alias("score"))
        .filter(col("score") >= threshold)
    )
    best = (
        cosines.withColumn("license", get(names, "template"))
        .groupBy("vector")
        .agg(_best_match().alias("best"))
    )
    matched = lookup_join(passages.drop("text"), best, ["vector"], "inner")
    return (
        matched.groupBy(*_TEXT_KEY_COLUMNS)
        .agg(F.min("best").alias("best"))
        .select(*_TEXT_KEY_COLUMNS, "best.license", "best.score")
    )


def _select_prefilter_terms(wanted: DataFrame, threshold: float) -> list[str]:
    """All terms of each template but its lightest ones, which together are too short a vector for the threshold."""
    lighter = Window.partitionBy("template").orderBy("template_weight", "term")
    reach = sqrt(F.sum(col("template_weight") ** 2).over(lighter))
    telling = wanted.withColumn("reach", reach).filter(col("reach") >= threshold - 1e-6)
    return [row.term for row in telling.select("term").distinct().collect()]


def _extract_candidate_passages(files: DataFrame, telling: list[str]) -> DataFrame:
    """The passages with a telling term, each with its hash as ``vector``."""
    is_telling = arrays_overlap(
        _extract_terms("text"), lit(telling).cast("array<string>")
    )
    whole = when(col("is_license_file"), array("text")).otherwise(array())
    cut = array_distinct(
        concat(split("text", "\n"), split("text", _BLANK_LINES_PATTERN), whole)
    )
    blocks = (
        files.filter(is_telling)
        .select(*_TEXT_KEY_COLUMNS, explode(cut).alias("text"))
        .filter(is_telling)
    )
    with_sentences = array_union(array("text"), split("text", _SENTENCE_BREAK_PATTERN))
    passages = blocks.select(
        *_TEXT_KEY_COLUMNS, explode(with_sentences).alias("text")
    ).filter(is_telling)
    return passages.withColumn("vector", xxhash64("text"))


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """For each folder with files, what it has ``inherited`` from the nearest of itself and its ancestors."""
    declared = (
        files.filter("is_license_file")
        .groupBy("folder")
        .agg(_best_match("path"))
        .toDF("ancestor", "inherited")
    )
    steps = array_remove(split("folder", "/"), "")
    folders = files.select("folder").dropna().distinct()
    depths = folders.withColumn("depth", explode(sequence(lit(0), size(steps))))
    ancestors = depths.withColumn(
        "ancestor", array_join(F.slice(steps, 1, col("depth")), "/")
    )
    licensed = lookup_join(ancestors, declared, ["ancestor"], "inner")
    return licensed.groupBy("folder").agg(
        max_by("inherited", "depth").alias("inherited")
    )
