"""Pipeline that transforms raw documents into packed training sequences.

Run with ``spark-submit corpus_pipeline.py FOLDER OUTPUT``, where FOLDER contains
``documents.parquet``. Every stage except the last preserves its input columns. With ``--stages``,
each stage's output is checkpointed, and rerunning the same command resumes an interrupted run.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from rollbook.llm import lines, mixing, packing, quality, simhash
from rollbook.llm.corpus import read_table, unique_column_name
from rollbook.llm.queries import SOURCE_WEIGHTS
from rollbook.scratch import materialize_and_clean_up, scratch_space
from rollbook.session import build_session
from rollbook.sources.catalog import Catalog
from rollbook.sources.runs import Run, commit_once

# Name of the report that stores a checkpointed stage's output.
RESULT = "result"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop the ones it rejects.

    Null and blank texts are also dropped. Long texts are scored without truncation, and duplicate
    rows are kept or dropped together. Other columns pass through regardless of name or value, and
    empty input produces empty output.
    """
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and update ``n_chars`` to match.

    A document consisting only of such lines is left unchanged, so the next stage keeps one copy of
    a widely mirrored text instead of none. All rows are retained, including duplicates, and null
    and empty texts are unchanged. Long texts are cleaned without truncation. Other columns pass
    through regardless of name or value, and empty input produces empty output.
    """
    removed_col = unique_column_name(docs, "removed")
    cleaned_df = lines.remove_boilerplate(
        docs, spare_mirrors=True, count_as=removed_col
    )
    if "n_chars" in docs.columns:
        n_chars = when(col(removed_col) > 0, length("text")).otherwise(col("n_chars"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.drop(removed_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the smallest id per group.

    Null ids sort last. Null, empty and blank texts form one group, and long texts are hashed
    without truncation. Other columns pass through regardless of name or value, and empty input
    produces empty output.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by ``SOURCE_WEIGHTS``, using the corpus word count as the budget.

    Each document is sampled up to three times. Null is treated as a regular source, and texts
    without words are never sampled. Long texts are never truncated, and duplicate rows are sampled
    together. Other columns pass through regardless of name or value, and empty input produces empty
    output.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    mix_plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.apply_mix(docs, mix_plan, ordered=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return their pieces with token ids.

    Rows are first restored to the mix's interleaved order, so every prefix by ``sequence_id``
    preserves the source proportions and the output does not depend on partitioning. A null or empty
    text becomes one end token, long texts span sequences, and duplicate rows are each packed. Null
    ids stay null, other columns are ignored, and empty input produces empty output.
    """
    positioned_df = mixing.with_mix_position(
        docs.select("doc_id", "source", "text"), "position"
    )
    return packing.explode_pieces(
        packing.pack_sequences(positioned_df, position="position")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each.

    A stage's input and scratch tables are deleted as soon as its output is written.
    """
    return materialize_and_clean_up(spark, lambda: _after(spark, sf_dir, len(STAGES)))


def run_with_checkpoints(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Like ``run``, but commit each stage to ``target/<name>`` and skip committed stages.

    Only the interrupted stage is recomputed on restart. Each stage's manifest records ``rows_in``
    and ``rows_out``. A target written from a different source folder is rejected.
    """

    def commit_stage(
        name: str, stage: Stage, source: Catalog, docs: DataFrame
    ) -> Catalog:
        def run_stage(stage_run: Run) -> None:
            result_df = stage_run.keep(RESULT, stage(spark, docs, folder))
            stage_run.notes.update(rows_in=docs.count(), rows_out=result_df.count())

        return commit_once(spark, source.folders, f"{target}/{name}", name, run_stage)

    catalog = Catalog(spark, folder)
    df = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        catalog = commit_stage(name, stage, catalog, df)
        df = catalog.report(RESULT)
    return df


def _after(spark: SparkSession, folder: str, count: int) -> DataFrame:
    """Return the output of the first ``count`` stages, materializing all but the last."""
    if count > 1:
        docs = materialize_and_clean_up(spark, lambda: _after(spark, folder, count - 1))
    else:
        docs = read_table(spark, folder, "documents")
    _, stage = STAGES[count - 1]
    return stage(spark, docs, folder)


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="the folder that has documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages", help="a folder in which to keep the result of every stage"
    )
    options = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        if options.stages:
            packed_df = run_with_checkpoints(spark, options.folder, options.stages)
        else:
            packed_df = _after(spark, options.folder, len(STAGES))
        packed_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
