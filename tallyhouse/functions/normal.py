"""The standard normal distribution as native expressions, cheap enough to apply to every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named_exprs

# Numerators and denominators, highest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_QUANTILE_COEFFS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_QUANTILE_COEFFS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_QUANTILE_COEFFS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)

# Hart's (1968) approximation of the upper tail divided by exp(-z^2 / 2), highest power first.
_SCALED_TAIL_COEFFS = (
    (
        0.0352624965998911,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ),
    (
        0.0883883476483184,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ),
)


def polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    """The SQL formula of a polynomial in ``x``, from its coefficients with the highest power first."""
    formula = f"{coefficients[0]!r}D"
    for coefficient in coefficients[1:]:
        formula = f"({formula} * ({x}) + {coefficient!r}D)"
    return formula


def _rational_sql(coefficients: Sequence[Sequence[float]], x: str) -> str:
    numerator, denominator = coefficients
    return f"({polynomial_sql(numerator, x)} / {polynomial_sql(denominator, x)})"


def with_normal_cdf(df: DataFrame, name: str, z: str) -> DataFrame:
    """Add the probability of a value at most ``z`` (a SQL formula), to about 15 decimals."""
    tail = f"exp(-0.5D * _distance * _distance) * {_rational_sql(_SCALED_TAIL_COEFFS, '_distance')}"
    prepared = df.select("*", *named_exprs(_z=z, _distance=f"least(abs({z}), 40D)"))
    return prepared.select(
        *df.columns, *named_exprs(**{name: f"abs(int(_z > 0) - {tail})"})
    )


def with_normal_quantile(df: DataFrame, name: str, p: str) -> DataFrame:
    """Add the value below which the probability is ``p`` (a SQL formula); exactly 0 at one half."""
    # The polynomials share one non-null argument, which keeps the generated code small enough to be compiled.
    depth = f"sqrt(-ln(least({p}, 1 - ({p}))))"
    argument = "if(abs(_offset) <= 0.425D, 0.180625D - _offset * _offset, _depth - if(_depth <= 5, 1.6D, 5D))"
    quantile = f"""
        CASE WHEN abs(_offset) <= 0.425D THEN _offset * {_rational_sql(_CENTRAL_QUANTILE_COEFFS, "_x")}
             WHEN _depth <= 5 THEN sign(_offset) * {_rational_sql(_TAIL_QUANTILE_COEFFS, "_x")}
             ELSE sign(_offset) * {_rational_sql(_FAR_TAIL_QUANTILE_COEFFS, "_x")} END"""
    return (
        df.select("*", *named_exprs(_offset=f"({p}) - 0.5D", _depth=depth))
        .select("*", *named_exprs(_x=f"coalesce({argument}, 0D)"))
        .select(*df.columns, *named_exprs(**{name: quantile}))
    )
