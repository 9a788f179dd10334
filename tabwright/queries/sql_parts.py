"""SQL fragments and helpers shared by multiple queries."""

from collections.abc import Iterable


def finite_or_null(expression: str) -> str:
    """Return SQL that casts the expression to a double, or yields null if it is not finite."""
    return f"(CASE WHEN isfinite({expression}) THEN ({expression})::DOUBLE END)"


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``{c}``, and join the results."""
    return separator.join(template.format(c=name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    return render_each(template, names, " UNION ALL ")


def string_list_literal(values: Iterable[str]) -> str:
    return (
        "[" + ", ".join("'" + value.replace("'", "''") + "'" for value in values) + "]"
    )


def position(list_expr: str, value_expr: str) -> str:
    """Return SQL for the 0-based index of a value in a list, or -1 if absent. The list must not contain nulls."""
    return f"(coalesce(list_position({list_expr}, {value_expr}), 0) - 1)::INT"


def sorted_distinct_values(column: str, table: str) -> str:
    return f"(SELECT list(DISTINCT {column} ORDER BY {column}) FROM {table} WHERE {column} IS NOT NULL)"


def quantile(expression: str, probability: float | str, table: str) -> str:
    return f"(SELECT quantile_cont({finite_or_null(expression)}, {probability}) FROM {table})"


def clip(expression: str, lower: str = "NULL", upper: str = "NULL") -> str:
    return f"(CASE WHEN isfinite({expression}) THEN greatest(least({expression}::DOUBLE, {upper}), {lower}) END)"


def unpivot_numeric(
    table: str, columns: Iterable[str], passthrough_sql: str = ""
) -> str:
    return union(
        f"SELECT '{{c}}' AS column_name, {passthrough_sql} {{c}}::DOUBLE AS value FROM {table} WHERE isfinite({{c}})",
        columns,
    )


def unpivot_categorical(
    table: str, columns: Iterable[str], passthrough_sql: str = ""
) -> str:
    return union(
        f"SELECT '{{c}}' AS column_name, {passthrough_sql} {{c}} AS category FROM {table} WHERE {{c}} IS NOT NULL",
        columns,
    )


def union_train_test(task: str) -> str:
    return f"""(SELECT 'train' AS split, * FROM {task}_train
                UNION ALL BY NAME SELECT 'test' AS split, * FROM {task}_test)"""


def feature_cross(left_col: str, right_col: str) -> str:
    return f"(coalesce({left_col}, 'nan') || '_' || coalesce({right_col}, 'nan'))"


def log_loss(score_expr: str) -> str:
    clipped_probability = f"least(greatest({score_expr}, 1e-15), 1 - 1e-15)"
    return f"-ln(CASE label WHEN 1 THEN {clipped_probability} WHEN 0 THEN 1 - {clipped_probability} END)"


def auc(table: str, group_keys: str, score_expr: str) -> str:
    """Return SQL that computes ``auc`` per group of ``table`` from the rank sum of the positives (Mann-Whitney U)."""
    return f"""
        SELECT {group_keys}, (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                       / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY {score_expr})
                        + (count(*) OVER (PARTITION BY {group_keys}, {score_expr}) - 1) / 2 AS mid_rank FROM {table})
        GROUP BY {group_keys}"""


LABELLED_LOANS = "(SELECT *, loan_paid_back::INT AS label FROM loan_train WHERE loan_paid_back IN (0, 1))"

VALID_SCORES = "(SELECT DISTINCT * FROM loan_scores WHERE probability BETWEEN 0 AND 1)"

LABELLED_SCORES = (
    f"(SELECT s.*, label FROM {VALID_SCORES} s JOIN {LABELLED_LOANS} USING (id))"
)

PIVOTED_SCORES = f"""(
    SELECT run_id, id, b.probability AS birch, o.probability AS oak, p.probability AS pine,
           greatest(b.scored_at, o.scored_at, p.scored_at) AS completed_at
    FROM {VALID_SCORES} b JOIN {VALID_SCORES} o USING (run_id, id) JOIN {VALID_SCORES} p USING (run_id, id)
    WHERE b.model = 'birch' AND o.model = 'oak' AND p.model = 'pine')"""

LABELLED_PREDICTIONS = """(
    SELECT p.*, exam_score AS actual
    FROM (SELECT DISTINCT * FROM exam_predictions) p JOIN exam_train USING (id) WHERE isfinite(exam_score))"""

RESIDUALS = "({})".format(
    union(
        "SELECT '{c}' AS model, id, fold, actual, {c} AS predicted, actual - {c} AS residual"
        f" FROM {LABELLED_PREDICTIONS} WHERE isfinite({{c}})",
        ("birch", "oak", "pine"),
    )
)
