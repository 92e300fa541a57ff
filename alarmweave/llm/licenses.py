"""Detect the license of every file in a set of repositories, using only built-in DataFrame functions.

1. Split each text into *sections* at copyright notices and horizontal rules, which separate bundled licenses.
   Extract *passages* from each section: every line and paragraph with a license keyword, the headers formed by
   concatenating them and, for license files, the full section and full file. Deduplicate the passages.
2. Convert passages and templates to sparse TF-IDF vectors, stored as (term, weight) rows, and join on the term to
   compute cosine similarity. A file gets the license of the match with the most terms in its first matching section.
3. Files with no direct match inherit from the nearest ancestor directory that contains a license file. Each distinct
   directory is joined to those directories on its ancestor paths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alarmweave.llm.license_templates import PROPRIETARY, TEMPLATES
from alarmweave.llm.rows import content_digest, text_or_empty
from alarmweave.llm.runtime import workspace
from alarmweave.operators.frames import with_non_inlined_columns
from alarmweave.operators.hot_keys import join_summary_with_salting
from alarmweave.scratch import materialize, materialize_with_count

# SPDX value for a license that is present but could not be identified.
UNIDENTIFIED = "NOASSERTION"
# Lowercase substrings that mark a line or paragraph as license-related.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "cc0",
)

_LICENSE_FILE_NAME = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/]*|\.(txt|md|rst|html|lesser))?$"
)
_COPYRIGHT_HOLDER = r"copyright ?(\(c\)|©|\d{4})((?!all rights|licen|released).){0,200}"
_HORIZONTAL_RULE = r"\n\r?\n[-=_*]{4,}\r?\n"
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
_TERM = r"[\p{L}\p{N}]+(\.\d+)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.8,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the license for each row of ``doc_id``, ``repo``, ``path`` and ``text``.

    Returns ``doc_id``, ``repo`` and ``path`` along with the ``license``, its ``origin`` (``header``, ``license_file``
    or ``inherited``), the file it was found in (``license_path``) and the cosine similarity ``score``. All four are
    null if no license applies. A license file that matches no template is ``NOASSERTION``, which is then inherited in
    place of any license from a parent directory.

    Files state their own license before any bundled ones, so the earliest matching section takes precedence. "All
    rights reserved" applies only if nothing else matches. Ties are broken by most terms shared with the template, then
    highest cosine similarity, then the license name that sorts last.

    Null text is treated as empty, a null path as being in the root directory, and rows with a null ``repo`` as one
    repository. Duplicate rows are preserved. Other columns are ignored, and empty input produces an empty result.
    """
    with workspace(files.sparkSession) as persist_result:
        scanned_df = materialize(_with_passages(files, keywords))
        passages = (
            scanned_df.select(
                "file", F.posexplode("passages").alias("section", "contents")
            )
            .select("file", "section", F.explode("contents").alias("content"))
            .withColumn("passage", content_digest("content"))
        )
        distinct_passages = passages.groupBy("passage", "content").agg(
            F.count("*").alias("n_rows")
        )
        matches = materialize(
            _match_templates(distinct_passages, templates, min_cosine)
        )
        file_matches = join_summary_with_salting(
            passages.drop("content"), matches, "passage", spread=["file"]
        )
        best_match = F.max_by(
            "match",
            F.struct(F.col("match.license") != PROPRIETARY, -F.col("section"), "match"),
        )
        direct_matches = scanned_df.drop("passages").join(
            file_matches.groupBy("file").agg(best_match.alias("own")), "file", "left"
        )
        unidentified = _match_struct(
            F.lit(0).cast("long"), F.lit(0.0), F.lit(UNIDENTIFIED)
        )
        classified_df = materialize(
            direct_matches.withColumn(
                "own", F.coalesce("own", F.when(F.col("is_license"), unidentified))
            )
        )
        resolved_df = join_summary_with_salting(
            classified_df,
            materialize(_resolve_inherited_licenses(classified_df)),
            "directory",
            spread=["file"],
            how="left",
        )

        has_direct_match = F.col("own").isNotNull()
        match = F.coalesce("own", "above.match")
        origin = F.when(F.col("is_license"), "license_file").when(
            has_direct_match, "header"
        )
        return persist_result(
            resolved_df.select(
                "file.doc_id",
                "file.repo",
                "file.path",
                match["license"].alias("license"),
                origin.when(F.col("above").isNotNull(), "inherited").alias("origin"),
                F.when(has_direct_match, F.col("file.path"))
                .otherwise(F.col("above.path"))
                .alias("license_path"),
                match["score"].alias("score"),
            )
        )


def _with_passages(files: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return each ``file`` with its directory and candidate license ``passages``, one array per section."""
    text = F.col("text")
    is_license = F.col("is_license")

    def has_keyword(part: Column) -> Column:
        return reduce(or_, (part.contains(keyword) for keyword in keywords))

    def split_section(section: Column) -> Column:
        lines, paragraphs = (
            F.filter(F.split(section, separator), has_keyword)
            for separator in ("\n", _BLANK_LINE)
        )
        return F.struct(
            lines.alias("lines"),
            paragraphs.alias("paragraphs"),
            F.when(is_license, section).alias("all"),
        )

    def extract_passages(section: Column, index: Column) -> Column:
        headers = (
            F.array_join(section[field], "\n") for field in ("lines", "paragraphs")
        )
        whole_file = F.when(is_license & (index == 0), F.array_join("sections.all", ""))
        candidates = F.concat(
            section["lines"],
            section["paragraphs"],
            F.array(*headers, section["all"], whole_file),
        )
        return F.array_except(F.array_compact(candidates), F.lit([""]))

    path_parts = F.split(text_or_empty("path"), "/")
    parsed_df = files.select(
        F.struct("doc_id", "repo", "path", F.xxhash64("text").alias("text_hash")).alias(
            "file"
        ),
        F.filter(
            F.slice(path_parts, 1, F.size(path_parts) - 1),
            lambda part: ~part.isin("", "."),
        ).alias("folders"),
        text_or_empty("path").rlike(_LICENSE_FILE_NAME).alias("is_license"),
        "text",
    )
    lowercased_df = with_non_inlined_columns(parsed_df, text=F.lower(text_or_empty()))
    # The split also drops copyright holders and years, which vary between files and would outweigh a short notice.
    sections = F.when(
        is_license | has_keyword(text),
        F.transform(
            F.split(text, f"{_COPYRIGHT_HOLDER}|{_HORIZONTAL_RULE}"), split_section
        ),
    )
    return with_non_inlined_columns(lowercased_df, sections=sections).select(
        "file",
        "folders",
        "is_license",
        _directory_key(F.col("file.repo"), F.col("folders")).alias("directory"),
        F.transform("sections", extract_passages).alias("passages"),
    )


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float
) -> DataFrame:
    """Return ``n_rows`` and the best template ``match`` for each distinct ``passage`` that reaches ``min_cosine``."""
    template_structs = [
        F.struct(F.lit(spdx_id).alias("license"), F.lit(text.lower()).alias("content"))
        for spdx_id, texts in templates.items()
        for text in dict.fromkeys(texts)
    ]
    templates_df = passages.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*template_structs))
    )
    templates_df = templates_df.withColumn(
        "passage", content_digest(F.to_json(F.array("license", "content")))
    )
    texts, n_texts = materialize_with_count(
        passages.unionByName(templates_df, allowMissingColumns=True)
    )
    vectors = materialize(_compute_tfidf_vectors(texts, n_texts))

    term_weights = vectors.select("passage", "license", "n_rows", F.inline("vector"))
    # Safe to broadcast: the number of rows is bounded by the templates argument.
    template_weights = term_weights.filter(F.col("license").isNotNull()).selectExpr(
        "passage AS template", "license", "term", "weight AS template_weight"
    )
    similarities = (
        term_weights.filter(F.col("license").isNull())
        .drop("license")
        .join(F.broadcast(template_weights), "term")
        .groupBy("passage", "n_rows", "template", "license")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias(
                "score"
            ),
            F.count("*").alias("n"),
        )
    )
    match = _match_struct(F.col("n"), F.col("score"), F.col("license"))
    best_match = F.max_by(match, F.struct("score", "n", "license")).alias("match")
    return (
        similarities.filter(F.col("score") >= min_cosine)
        .groupBy("passage", "n_rows")
        .agg(best_match)
    )


def _compute_tfidf_vectors(texts: DataFrame, n_texts: int) -> DataFrame:
    """Compute each text's L2-normalized TF-IDF ``vector``, using sublinear term frequency and smoothed IDF."""
    terms = F.explode(F.regexp_extract_all("content", F.lit(_TERM), 0)).alias("term")
    keys = ["passage", "license", "n_files"]
    occurrences = texts.withColumnRenamed("n_rows", "n_files").select(*keys, terms)
    term_counts = materialize(occurrences.groupBy(*keys, "term").count())
    doc_frequencies = materialize(
        term_counts.groupBy("term").agg(F.count("*").alias("n_rows"))
    )
    weight = (1 + F.log("count")) * (1 + F.log((1 + n_texts) / (1 + F.col("n_rows"))))
    unit_vector = F.transform(
        "vector",
        lambda entry: entry.withField("weight", entry["weight"] / F.col("length")),
    )
    return (
        join_summary_with_salting(
            term_counts, doc_frequencies, "term", spread=["passage"]
        )
        .withColumn("weight", weight)
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("term", "weight")).alias("vector"),
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
        )
        .select(
            "passage",
            "license",
            F.col("n_files").alias("n_rows"),
            unit_vector.alias("vector"),
        )
    )


def _resolve_inherited_licenses(classified_df: DataFrame) -> DataFrame:
    """Find the nearest license file in each directory or its ancestors.

    Returns ``directory``, its ``n_rows`` and that file as ``above``. Directories with no such file are omitted.
    """
    best_file = F.max(
        F.struct(F.col("own").alias("match"), F.col("file.path").alias("path"))
    ).alias("above")
    license_dirs = (
        classified_df.filter("is_license")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(best_file)
    )
    ancestor_keys = F.transform(
        F.sequence(F.lit(0), F.size("folders")),
        lambda depth: _directory_key(F.col("repo"), F.slice("folders", 1, depth)),
    )
    ancestors = materialize(
        classified_df.groupBy("directory", "file.repo", "folders")
        .agg(F.count("*").alias("n_files"))
        .select(
            "directory",
            "n_files",
            F.posexplode(ancestor_keys).alias("depth", "ancestor"),
        )
    )
    descendant_counts = ancestors.groupBy("ancestor").agg(F.count("*").alias("n_rows"))
    return (
        join_summary_with_salting(
            ancestors,
            materialize(license_dirs.join(descendant_counts, "ancestor")),
            "ancestor",
            spread=["directory"],
        )
        .groupBy("directory", F.col("n_files").alias("n_rows"))
        .agg(F.max_by("above", "depth").alias("above"))
    )


def _directory_key(repo: Column, folders: Column) -> Column:
    return F.to_json(F.array_prepend(folders, repo.cast("string")))


def _match_struct(n_terms: Column, score: Column, license: Column) -> Column:
    return F.struct(
        n_terms.alias("n_terms"), score.alias("score"), license.alias("license")
    )
