"""The six-area weighted credit scorecard as data, compiled to native ``when`` ladders.

Statement figures are read from labelled lines of the extracted text; each
metric compares a ratio of two figures (or one figure) against a ladder of
rungs, and the first rung met gives its points.  Comparisons are exact:
a ratio ``a / b >= t`` is evaluated as ``den(t) * a >= num(t) * b`` with ``b > 0``,
so no decimal rounding can move a statement across a band edge.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


# Statement labels, in document order, and the figure column each one fills.
LINE_ITEMS = [
    ("Revenue", "revenue"),
    ("Gross Profit", "gross_profit"),
    ("Operating Expenses", "operating_expenses"),
    ("Operating Income", "operating_income"),
    ("Net Income", "net_income"),
    ("Current Assets", "current_assets"),
    ("Total Assets", "total_assets"),
    ("Current Liabilities", "current_liabilities"),
    ("Total Liabilities", "total_liabilities"),
    ("Equity", "equity"),
    ("Operating Cash Flow", "operating_cash_flow"),
    ("Cash Obligations", "cash_obligations"),
]
FIGURES = [column for _, column in LINE_ITEMS]

# Point ladders per area.  A metric is (numerator, denominator or None, rungs);
# a rung is (comparison, threshold, points), read in order, first match wins.
# "any" matches every non-NULL figure.  Thresholds are exact decimal text.
SCORECARD = {
    "profitability": [
        ("net_income", "revenue", [(">=", "0.15", 30), (">=", "0.10", 25), (">=", "0.05", 20), (">=", "0.02", 15), (">=", "0", 10)]),
        ("net_income", "total_assets", [(">=", "0.15", 20), (">=", "0.10", 16), (">=", "0.05", 12), (">=", "0.02", 8), (">=", "0", 4)]),
    ],
    "liquidity": [
        ("current_assets", "current_liabilities", [(">=", "2.0", 40), (">=", "1.5", 32), (">=", "1.2", 24), (">=", "1.0", 16), (">=", "0.8", 8)]),
    ],
    "solvency": [
        ("total_liabilities", "equity", [("<=", "0.5", 40), ("<=", "1.0", 32), ("<=", "1.5", 24), ("<=", "2.0", 16), ("<=", "3.0", 8)]),
        ("total_liabilities", "total_assets", [("<=", "0.30", 20), ("<=", "0.50", 16), ("<=", "0.60", 12), ("<=", "0.70", 8), ("<=", "0.80", 4)]),
    ],
    "cash_flow": [
        ("operating_cash_flow", "current_liabilities", [(">=", "0.5", 30), (">=", "0.3", 24), (">=", "0.2", 18), (">=", "0.1", 12), (">=", "0", 6)]),
        ("operating_cash_flow", None, [(">", "0", 20)]),
        ("operating_cash_flow", "cash_obligations", [(">=", "1.0", 10), (">=", "0.8", 8), (">=", "0.6", 6), (">=", "0.4", 4)]),
    ],
    "growth": [
        ("revenue", None, [(">", "1000000000", 25), (">=", "500000000", 20), (">=", "200000000", 15), (">=", "100000000", 10), ("any", "0", 5)]),
        ("net_income", None, [(">", "0", 15)]),
        ("operating_income", None, [(">", "0", 10)]),
        ("gross_profit", None, [(">", "0", 5)]),
    ],
    "efficiency": [
        ("revenue", "total_assets", [(">=", "1.5", 60), (">=", "1.2", 48), (">=", "1.0", 36), (">=", "0.8", 24), (">=", "0.5", 12)]),
        ("operating_expenses", "revenue", [("<=", "0.20", 40), ("<=", "0.30", 32), ("<=", "0.40", 24), ("<=", "0.50", 16), ("<=", "0.60", 8)]),
    ],
}
AREAS = list(SCORECARD)

# Area maxima and weights (percent); the normalised score divides each area by its maximum.
AREA_MAX = {"profitability": 50, "liquidity": 40, "solvency": 60, "cash_flow": 60, "growth": 55, "efficiency": 100}
AREA_WEIGHT = {"profitability": 25, "liquidity": 20, "solvency": 20, "cash_flow": 15, "growth": 10, "efficiency": 10}

# Integer units of the normalised score: weight/max scaled so the total tops out at 66000,
# i.e. 330P + 330L + 220S + 165C + 120G + 66E, and score = units div 660.
UNIT_TOTAL = 66000
UNITS_PER_POINT = {area: UNIT_TOTAL * AREA_WEIGHT[area] // (100 * AREA_MAX[area]) for area in AREAS}
UNITS_PER_SCORE = UNIT_TOTAL // 100

# Risk grades: (grade, lowest score, interest %, loan-to-value %, term in months); F is rejected.
GRADES = [
    ("A", 85, 8, 70, 36),
    ("B", 70, 12, 50, 24),
    ("C", 55, 18, 30, 12),
    ("D", 40, 24, 20, 6),
    ("F", 0, None, None, None),
]

# Named ratios reported for analysts (plain fractions, never used for banding).
RATIOS = [
    ("net_profit_margin", "net_income", "revenue"),
    ("return_on_assets", "net_income", "total_assets"),
    ("current_ratio", "current_assets", "current_liabilities"),
    ("debt_to_equity", "total_liabilities", "equity"),
    ("debt_to_assets", "total_liabilities", "total_assets"),
    ("operating_cash_flow_ratio", "operating_cash_flow", "current_liabilities"),
    ("cash_flow_adequacy", "operating_cash_flow", "cash_obligations"),
    ("asset_turnover", "revenue", "total_assets"),
    ("operating_expense_ratio", "operating_expenses", "revenue"),
]

TABLE_ROW = r"^\|([^|]*)\|([^|]*)\|$"
COLON_LINE = r"(?s)^([^:]*):(.*)$"


# -- statement text -> figures ------------------------------------------------

STRIP = r"^\s+|\s+$"


def _rupiah_sql(amount: str) -> str:
    """SQL reading amount text as whole rupiah: drop every 'Rp ' and '.', trim, then a signed whole number."""
    cleaned = f"regexp_replace(replace(replace({amount}, 'Rp ', ''), '.', ''), r'{STRIP}', '')"
    return f"CASE WHEN {cleaned} RLIKE r'^[+-]?[0-9]+$' THEN try_cast({cleaned} AS DECIMAL(38,0)) END"


def statement_lines_sql(text: str) -> str:
    """SQL turning a text into its trimmed lines, each as (label in lower case, amount text).

    A line is a table row ``| label | amount |`` (cells trimmed) or ``label: amount``.
    """
    trimmed = f"transform(split({text}, r'\r\n|\r|\n'), raw -> regexp_replace(raw, r'{STRIP}', ''))"
    row = f"line RLIKE r'{TABLE_ROW}'"
    label = (f"CASE WHEN {row} THEN lower(regexp_replace(regexp_extract(line, r'{TABLE_ROW}', 1), r'{STRIP}', '')) "
             f"WHEN instr(line, ':') > 0 THEN lower(regexp_extract(line, r'{COLON_LINE}', 1)) END")
    amount = (f"CASE WHEN {row} THEN regexp_extract(line, r'{TABLE_ROW}', 2) "
              f"ELSE regexp_extract(line, r'{COLON_LINE}', 2) END")
    return f"transform({trimmed}, line -> named_struct('label', {label}, 'amount', {amount}))"


def statement_lines(text: Column | str) -> Column:
    """The text's lines as an array of (label, amount) structs; ``text`` names a column."""
    return F.expr(statement_lines_sql(text if isinstance(text, str) else "extracted_layout"))


def figure_sql(lines: str, label: str) -> str:
    first = f"try_element_at(filter({lines}, p -> p.label = '{label.lower()}'), 1).amount"
    return _rupiah_sql(first)


def figure(parsed_lines: Column | str, label: str) -> Column:
    """The amount on the first line labelled ``label`` (any case), DECIMAL(38,0); NULL if unreadable or absent."""
    return F.expr(figure_sql(parsed_lines if isinstance(parsed_lines, str) else "_lines", label))


# -- figures -> points ---------------------------------------------------------

def _rung_sql(op: str, threshold: str, numerator: str, denominator: str | None) -> str:
    if op == "any":
        return f"{numerator} IS NOT NULL"
    t = Fraction(threshold)
    if denominator is None:
        return f"try_multiply({numerator}, {t.denominator}) {op} {t.numerator}"
    return f"try_multiply({numerator}, {t.denominator}) {op} try_multiply({denominator}, {t.numerator})"


def metric_points_sql(numerator: str, denominator: str | None, rungs) -> str:
    """SQL for one metric: the first rung met, else 0; NULL figures or a denominator <= 0 earn 0."""
    whens = " ".join(f"WHEN {_rung_sql(op, threshold, numerator, denominator)} THEN {points}"
                     for op, threshold, points in rungs)
    ladder = f"CASE {whens} ELSE 0 END"
    if denominator is None:
        return ladder
    return f"CASE WHEN {denominator} > 0 THEN {ladder} ELSE 0 END"


def any_figure_sql() -> str:
    return "(" + " OR ".join(f"{c} IS NOT NULL" for c in FIGURES) + ")"


def any_figure() -> Column:
    return F.expr(any_figure_sql())


def area_points_sql(area: str) -> str:
    """SQL summing an area's metric points as INT; NULL when the statement has no readable figure at all."""
    total = " + ".join(metric_points_sql(num, den, rungs) for num, den, rungs in SCORECARD[area])
    return f"CASE WHEN {any_figure_sql()} THEN CAST({total} AS INT) END"


def area_points(area: str) -> Column:
    """An area's points as one native expression compiled from the ladder data."""
    return F.expr(area_points_sql(area))


def score_units_sql() -> str:
    """SQL for the normalised weighted total in integer units (0 to 66000) over the six area columns."""
    return "CAST(" + " + ".join(f"{area} * {UNITS_PER_POINT[area]}" for area in AREAS) + " AS INT)"


def grade_sql(score: str) -> str:
    """SQL for the risk grade of a score expression (NULL stays NULL)."""
    return "CASE " + " ".join(f"WHEN {score} >= {lowest} THEN '{grade}'" for grade, lowest, *_ in GRADES) + " END"


def term_sql(score: str, index: int) -> str:
    """SQL for interest (1), loan-to-value (2) or term (3) of a score's grade; NULL for F or NULL."""
    whens = " ".join(f"WHEN {score} >= {row[1]} THEN {row[index + 1]}" for row in GRADES if row[index + 1] is not None)
    return f"CAST(CASE {whens} END AS INT)"


def score_units() -> Column:
    """Normalised weighted total in integer units (0 to 66000) over the six area columns."""
    total = None
    for area in AREAS:
        term = F.col(area) * F.lit(UNITS_PER_POINT[area])
        total = term if total is None else total + term
    return total.cast("int")


def literal_score() -> Column:
    """Raw points weighted directly, ``(25P+20L+20S+15C+10G+10E) div 100``: at most 57."""
    total = None
    for area in AREAS:
        term = F.col(area) * F.lit(AREA_WEIGHT[area])
        total = term if total is None else total + term
    return F.floor(total / F.lit(100)).cast("int")


def grade_for(score: Column) -> Column:
    expr = None
    for grade, lowest, *_ in GRADES:
        cond = score >= lowest
        expr = F.when(cond, F.lit(grade)) if expr is None else expr.when(cond, F.lit(grade))
    return expr


def term_for(grade: Column, index: int) -> Column:
    """Interest (1), loan-to-value (2) or term (3) of a grade; NULL for F or NULL."""
    expr = None
    for row in GRADES:
        if row[index + 1] is None:
            continue
        cond = grade == row[0]
        value = F.lit(row[index + 1])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.cast("int")


def ratio(numerator: str, denominator: str) -> Column:
    """A plain-fraction ratio as DOUBLE; NULL when a figure is NULL or the denominator is 0 or less."""
    num, den = F.col(numerator), F.col(denominator)
    return F.when(num.isNotNull() & (den > 0), num.cast("double") / den.cast("double"))
