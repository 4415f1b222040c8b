"""Solve a sparse, symmetric, positive definite system of linear equations held in DataFrames.

Plain conjugate gradients must store their vectors and sum them up after every product with the
matrix. The s-step form (Chronopoulos and Gear, 1989) chains several products in one plan. The next
steps stay within the span of those products, so they can be taken on a few coordinates, given the
inner products of that basis. These are all that is collected.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricemill.operators.staging import ScratchSpace, materialize

_TOLERANCE = 1e-11
_STEPS_PER_PASS = 5

# The search direction and the preconditioned residual, then the same pair after each product.
_BASIS_COLUMNS = [f"basis_{i}" for i in range(2 * (_STEPS_PER_PASS + 1))]

# A sum that cancels to this fraction of its terms has fewer than six significant digits left.
_NUMERICAL_TOLERANCE = 1e-10


def solve_symmetric(equations: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Return the `solution` for each `id`, using CG with a Jacobi (diagonal) preconditioner.

    `equations` holds each unknown's `id`, `diagonal` entry and right-hand side `target`.
    `off_diagonal` holds each remaining matrix `entry` once, indexed by the IDs `a` and `b`. Raises
    `ArithmeticError` if the matrix is found not to be positive definite or a value is not finite.
    """
    initial_basis = [f"target / diagonal AS {name}" for name in _BASIS_COLUMNS[:2]]
    state = equations.selectExpr("id", "diagonal", "0D AS solution", *initial_basis)
    symmetric_df = off_diagonal.selectExpr("stack(2, a, b, b, a) AS (a, b)", "entry")
    with ScratchSpace() as scratch:
        matrix = scratch.materialize(
            symmetric_df.union(equations.selectExpr("id", "id", "0D"))
        )
        basis, threshold = None, None
        while True:
            basis = scratch.materialize(
                _with_krylov_basis(state, matrix), replacing=basis
            )
            gram = _compute_gram_matrix(basis)
            threshold = gram[1, 1] * _TOLERANCE**2 if threshold is None else threshold
            coordinates, converged = _run_cg_iterations(gram, threshold)
            state = _update_solver_state(basis, coordinates)
            if converged:
                return materialize(state.select("id", "solution"))


def _with_krylov_basis(state: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add the remaining Krylov basis columns.

    Explicit zeros on the diagonal of `matrix` preserve each unknown's columns across a product.
    """
    for num_computed in range(2, len(_BASIS_COLUMNS), 2):
        existing_cols = ["diagonal", "solution", *_BASIS_COLUMNS[:num_computed]]
        agg_exprs = {
            name: f"max({name}) FILTER (WHERE a = b)" for name in existing_cols
        }
        for input_col, name in zip(existing_cols[-2:], _BASIS_COLUMNS[num_computed:]):
            agg_exprs[name] = f"sum(entry * {input_col}) / {agg_exprs['diagonal']}"
        state = (
            matrix.join(state.withColumnRenamed("id", "b"), "b")
            .groupBy(col("a").alias("id"))
            .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
        )
    return state


def _compute_gram_matrix(basis: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the basis, weighted by the diagonal."""
    pairs = combinations_with_replacement(_BASIS_COLUMNS, 2)
    sums = basis.selectExpr(
        *(f"sum(diagonal * {left} * {right})" for left, right in pairs)
    ).first()
    gram, (row_idx, col_idx) = np.zeros((len(_BASIS_COLUMNS),) * 2), np.triu_indices(
        len(_BASIS_COLUMNS)
    )
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = [total or 0 for total in sums]
    return gram


def _run_cg_iterations(gram: np.ndarray, threshold: float) -> tuple[np.ndarray, bool]:
    """Run one pass of CG iterations in basis coordinates.

    Returns the coordinates of the solution update, search direction and residual, and whether the
    squared residual norm has reached `threshold`. The pass stops early if rounding error would make
    the next step unreliable; the next pass then takes that step in a new basis.
    """

    def error_bound(left: np.ndarray, right: np.ndarray) -> float:
        return _NUMERICAL_TOLERANCE * (abs(left) @ abs(gram) @ abs(right))

    identity = np.eye(len(gram))
    # The preconditioned matrix is the identity plus a shift of each basis vector to its successor.
    matrix = identity + np.eye(len(gram), k=-2)
    delta, direction, residual = np.zeros(len(gram)), *identity[:2]
    converged = gram[1, 1] <= threshold
    for step in range(_STEPS_PER_PASS):
        product = matrix @ direction
        slope = direction @ gram @ residual
        curvature = direction @ gram @ product
        is_unstable = slope < error_bound(
            direction, residual
        ) or curvature < error_bound(direction, product)
        if converged or (step and is_unstable):
            break
        if not curvature > 0:
            raise ArithmeticError("the equations are not finite and positive definite")
        delta = delta + slope / curvature * direction
        residual = residual - slope / curvature * product
        direction = residual - residual @ gram @ product / curvature * direction
        converged = (
            residual @ gram @ residual + error_bound(residual, residual) <= threshold
        )
    return np.array([delta, direction, residual]), converged


def _update_solver_state(basis: DataFrame, coordinates: np.ndarray) -> DataFrame:
    delta, direction, residual = (
        " + ".join(
            f"factors[{row}][{i}] * {name}" for i, name in enumerate(_BASIS_COLUMNS)
        )
        for row in range(len(coordinates))
    )
    # Spark inlines numeric literals in generated code but not arrays, so all passes reuse the code.
    factors = (
        f"explode(from_json('[{coordinates.tolist()}]', 'array<array<array<double>>>'))"
    )
    return basis.selectExpr("*", f"{factors} AS factors").selectExpr(
        "id",
        "diagonal",
        f"solution + ({delta}) AS solution",
        f"{direction} AS {_BASIS_COLUMNS[0]}",
        f"{residual} AS {_BASIS_COLUMNS[1]}",
    )
