"""Exact top-k search by inner product, using distributed histogram selection."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.arrays import ranges
from rollbook.scratch import materialize

# Number of scores, or histogram bins, that a task holds in memory at a time.
_SCORES_PER_BATCH = 1 << 20

# Scores that overflow a long are clamped to these bounds, preserving their order against the rest.
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Search state columns, sorted candidate ids, and each search's scores and eligibility mask.
_ScoredBatch = tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]
_TileProcessor = Callable[[Iterator[_ScoredBatch]], Iterator[dict[str, np.ndarray]]]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_same_id: bool = True,
    histogram_bits: int = 10,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs have a ``vec_id`` and an integer ``vector``. They are split into blocks of about
    ``block_values`` components, and each pair of blocks (a tile) is scored in one task, so neither
    input has to fit in memory and no scores are stored. Histograms of ``2 ** histogram_bits`` bins
    are summed per query, and each pass refines the bin containing the kth score until that score
    is known. A final pass keeps all higher scores and breaks ties by smallest id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Rows with a null id, vector
    or component are dropped. Shorter vectors, including empty ones, are zero-padded. Duplicate
    rows count as separate queries or candidates, but ``skip_same_id`` excludes all candidates with
    the query's id. Other columns are ignored, and the result is empty if either input is.
    Scores are exact for components of any size, and the search fails only if a score that it has
    to return is not strictly within the range of a long.
    """
    if k < 1 or histogram_bits < 1:
        raise ValueError("k and histogram_bits must be at least 1.")
    query_df, n_queries, query_width, query_norm = _prepare_vectors(queries)
    candidate_df, n_candidates, candidate_width, candidate_norm = _prepare_vectors(
        candidates
    )
    # By the Cauchy-Schwarz inequality, all scores lie strictly between -2 ** bits and 2 ** bits.
    bits = min(math.ceil(query_norm * candidate_norm * 1.001).bit_length(), 63)

    width = max(query_width, candidate_width, 1)
    block_rows = max(block_values // width, 1)
    n_tile_rows = math.ceil(n_queries / block_rows) or 1
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_tile_cols = max(
        math.ceil(n_candidates / block_rows), math.ceil(cores / n_tile_rows)
    )
    score_tile = partial(_compute_scores, width=width, skip_same_id=skip_same_id)

    def map_tiles(
        searches: DataFrame, processor: _TileProcessor, schema: str
    ) -> DataFrame:
        names = [field.split()[0] for field in schema.split(",")]

        def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            results = list(processor(score_tile(left, right.sort_by("vec_id"))))
            empty = np.zeros(0, np.int64)
            return pa.table(
                {n: np.concatenate([empty, *(x[n] for x in results)]) for n in names}
            )

        left = _replicate_to_tiles(
            searches, "tile_row", n_tile_rows, "tile_column", n_tile_cols
        )
        right = _replicate_to_tiles(
            candidate_df, "tile_column", n_tile_cols, "tile_row", n_tile_rows
        )
        keys = ["tile_row", "tile_column"]
        return (
            left.groupBy(*keys)
            .cogroup(right.groupBy(*keys))
            .applyInArrow(process_tile, schema)
        )

    # Invariant: the kth score is the ``wanted``-th highest score in [low, low + 2 ** span).
    span = bits + 1
    searches = query_df.withColumns(
        {"low": lit(-(1 << bits)).cast("long"), "wanted": lit(k)}
    )
    while span:
        shift = max(span - histogram_bits, 0)
        histogram_fn = partial(_build_histograms, shift=shift, bins=1 << (span - shift))
        histograms = map_tiles(searches, histogram_fn, "row long, low long, count long")
        searches, span = materialize(_narrow_search_ranges(searches, histograms)), shift

    matches = map_tiles(
        searches, _select_top_scores, "row long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    top_k = matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
    overflow = raise_error(format_string("A score of query %s overflows.", "query_id"))
    checked_score = when(col("score").isin(_LOWEST, _HIGHEST), overflow).otherwise(
        col("score")
    )
    return top_k.withColumn("score", checked_score)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int, float]:
    """Return the valid rows with a unique ``row`` id, their count, max dimension and max norm."""
    is_valid = isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    rows = materialize(
        vectors.filter(is_valid).select(
            monotonically_increasing_id().alias("row"),
            col("vec_id").cast("long"),
            col("vector").cast("array<long>"),
        )
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, width, max_squared_norm = rows.agg(
        F.count("*"), F.max(size("vector")), F.max(squared_norm)
    ).first()
    return rows, count, width or 0, math.sqrt(max_squared_norm or 0)


def _replicate_to_tiles(
    rows: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other_blocks: int
) -> DataFrame:
    """Hash each row into one block and replicate it across all blocks of the other input."""
    block_id = pmod(xxhash64("row"), lit(n_blocks)).cast("int")
    other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1)))
    return rows.withColumn(block_col, block_id).withColumn(other_col, other_block_ids)


def _narrow_search_ranges(searches: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each search to the lowest bin with fewer than ``wanted`` scores above it."""
    descending_window = Window.partitionBy("row").orderBy(desc("low"))
    selected_bins = (
        histograms.groupBy("row", "low")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(descending_window) - col("count"))
        .join(searches.select("row", "wanted"), "row")
        .filter(col("above") < col("wanted"))
        .groupBy("row")
        .agg(
            F.min("low").alias("low"),
            F.min(col("wanted") - col("above")).alias("wanted"),
        )
    )
    return searches.drop("low", "wanted").join(selected_bins, "row")


def _compute_scores(
    searches: pa.Table, candidates: pa.Table, width: int, skip_same_id: bool
) -> Iterator[_ScoredBatch]:
    if not searches.num_rows or not candidates.num_rows:
        return
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_block = _VectorBlock(candidates, width)
    batch_size = max(_SCORES_PER_BATCH // max(len(candidate_ids), 1024), 1)
    for offset in range(0, searches.num_rows, batch_size):
        batch = searches.slice(offset, batch_size)
        state = {
            name: batch[name].to_numpy() for name in ("row", "vec_id", "low", "wanted")
        }
        eligible = (state["vec_id"][:, None] != candidate_ids) | (not skip_same_id)
        yield state, candidate_ids, _VectorBlock(batch, width).times(
            candidate_block
        ), eligible


class _VectorBlock:
    """A block of vectors stored as both integers and doubles, with their norms."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        flat = np.zeros(len(lengths) * width, np.int64)
        flat[ranges(np.arange(len(lengths)) * width, lengths)] = pc.list_flatten(
            rows["vector"]
        )
        self.exact = flat.reshape(-1, width)
        self.doubles = self.exact.astype(np.float64)
        self.norms = np.linalg.norm(self.doubles, axis=1)

    def times(self, other: _VectorBlock) -> np.ndarray:
        """Compute all inner products, using the narrowest type that the norms guarantee is exact."""
        if self.norms.max() * other.norms.max() < 2**52:
            return (self.doubles @ other.doubles.T).astype(np.int64)
        scores = self.exact @ other.exact.T
        for row, norm in enumerate(self.norms):
            may_overflow = np.flatnonzero(norm * other.norms >= 2**62)
            exact_scores = other.exact[may_overflow].astype(object) @ self.exact[
                row
            ].astype(object)
            scores[row, may_overflow] = np.clip(exact_scores, _LOWEST, _HIGHEST)
        return scores


def _build_histograms(
    scored: Iterator[_ScoredBatch], shift: int, bins: int
) -> Iterator[dict]:
    """Yield each search's score counts, keyed by the bin's lower bound ``low``.

    Bins below a tile's top ``wanted`` scores cannot contain the global kth score and are omitted.
    """
    for state, _, scores, eligible in scored:
        # Two extra bins collect the out-of-range scores.
        bin_ids = np.clip(
            (scores >> shift) - (state["low"][:, None] >> shift), -1, bins
        )
        bin_ids[~eligible] = -1
        bin_ids += np.arange(len(scores))[:, None] * (bins + 2) + 1
        counts = np.bincount(bin_ids.ravel(), minlength=len(scores) * (bins + 2))
        counts = counts.reshape(-1, bins + 2)[:, 1:-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        search_idx, bin_idx = np.nonzero(
            (counts > 0) & (counts_above < state["wanted"][:, None])
        )
        low = state["low"][search_idx] + (bin_idx << shift)
        yield {
            "row": state["row"][search_idx],
            "low": low,
            "count": counts[search_idx, bin_idx],
        }


def _select_top_scores(scored: Iterator[_ScoredBatch]) -> Iterator[dict]:
    """Yield the scores above each search's kth score, plus up to ``wanted`` ties."""
    for state, candidate_ids, scores, eligible in scored:
        tied = eligible & (scores == state["low"][:, None])
        first_ties = tied & (tied.cumsum(axis=1) <= state["wanted"][:, None])
        search_idx, candidate_idx = np.nonzero(
            first_ties | eligible & (scores > state["low"][:, None])
        )
        yield {
            "row": state["row"][search_idx],
            "query_id": state["vec_id"][search_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": scores[search_idx, candidate_idx],
        }
