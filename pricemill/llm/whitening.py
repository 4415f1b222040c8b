"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The first pass computes the mean. In the second, each task sums the outer products of its centred
vectors, so a large offset causes no precision loss and only matrices are shuffled. Components are
computed by contour integration, with one task per eigenvalue interval. The data collected to the
driver is quadratic in the dimension and independent of the row count.

Null vectors and vectors with null or non-finite elements are excluded. Shorter vectors are
zero-padded, and rows are not deduplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, forall, lit

from pricemill.llm import feast
from pricemill.llm.arrays import ragged_indices
from pricemill.llm.documents import unwrap_docs, wrap_docs


def is_finite(vector: Column | str) -> Column:
    """Return whether an array contains only finite numbers, or null for a null array."""
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < np.inf, lit(False))
    )


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Moments":
        """Compute the moments of a vector column. The dimension is 0 if no vector is valid."""
        vectors = df.where(is_finite(column)).select(_as_doubles(column))
        count, mean = _count_and_mean(vectors)
        return cls(count, mean, _scatter_matrix(vectors, mean) / max(count, 1))

    def identity_error(self) -> float:
        """Return the covariance's maximum absolute deviation from the identity (0 if whitened)."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the input `moments`, and `components` as rows by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, components: int, column: str = "embedding"
    ) -> "Whitening":
        """Fit the model on all vectors in a column.

        Zero-variance directions cannot be scaled, so the model may have fewer `components` than
        requested, and has none for empty input or identical vectors. Variances below about 1e-12 of
        the largest are lost to rounding error and treated as zero. Components with equal variances
        form an arbitrary orthonormal basis of their eigenspace.
        """
        moments = Moments.of(df, column)
        return cls(
            moments, *_top_eigenpairs(df.sparkSession, moments.covariance, components)
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Drop rows with invalid vectors and add a `whitened` array with one value per component.

        Dimensions not seen during fitting are ignored.
        """
        mean = self.moments.mean
        projection = self.components.T / np.sqrt(self.variances)

        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (_to_matrix(vectors, len(mean)) - mean) @ projection
            offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            return pa.ListArray.from_arrays(offsets, whitened.ravel())

        valid_df = wrap_docs(df.where(is_finite(column)), _as_doubles(column))
        return unwrap_docs(
            valid_df, {"whitened": arrow_udf(whiten, "array<double>")("vector")}
        )


def _as_doubles(column: str) -> Column:
    return col(column).cast("array<double>").alias("vector")


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to `dim` columns."""
    row_idx, col_idx = ragged_indices(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), dim))
    in_bounds = col_idx < dim
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = pc.list_flatten(
        vectors
    ).to_numpy()[in_bounds]
    return matrix


def _count_and_mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the vector count and the mean vector.

    Each mean is clamped to the range of its values; otherwise rounding error could give a constant
    dimension a nonzero variance.
    """
    # Prepend a sentinel to every vector so the count at position 0 is the vector count.
    elements = vectors.selectExpr(
        "posexplode(array_prepend(vector, 0D)) AS (place, entry)"
    )
    clamped_mean = expr("least(greatest(avg(entry), min(entry)), max(entry))")
    dim_stats = sorted(
        elements.groupBy("place").agg(F.count("*"), clamped_mean).collect()
    )
    count = dim_stats[0][1] if dim_stats else 0
    return count, np.array(
        [mean * (dim_count / count) for _, dim_count, mean in dim_stats[1:]]
    )


def _scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the outer products of the centred vectors. Each task emits only its upper triangle."""
    dim = len(mean)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_scatter = np.zeros((dim, dim))
        for batch in batches:
            centred = _to_matrix(batch["vector"], dim) - mean
            partial_scatter += centred.T @ centred
        triangle = partial_scatter[np.triu_indices(dim)]
        yield pa.record_batch({"cell": np.arange(len(triangle)), "part": triangle})

    partial_sums = vectors.mapInArrow(compute_partial_scatter, "cell long, part double")
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    )
    row_idx, col_idx = (
        axis[cell_totals["cell"].to_numpy()] for axis in np.triu_indices(dim)
    )
    scatter = np.zeros((dim, dim))
    scatter[row_idx, col_idx] = scatter[col_idx, row_idx] = cell_totals[
        "total"
    ].to_numpy()
    return scatter


def _top_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    intervals = list(feast.top_intervals(covariance, num_components))

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            eigenvalues, eigenvectors = feast.compute_eigenpairs(
                covariance, intervals[index]
            )
            yield pa.record_batch(
                {"variance": eigenvalues, "component": list(eigenvectors)}
            )

    interval_ids = spark.range(len(intervals), numPartitions=max(len(intervals), 1))
    pairs = interval_ids.mapInArrow(
        solve_intervals, "variance double, component array<double>"
    ).toArrow()
    eigenpairs = pairs["variance"].to_numpy(), _to_matrix(
        pairs["component"], len(covariance)
    )
    variances, components = feast.merge_eigenpairs(*eigenpairs)
    return variances[:num_components], components[:num_components]
