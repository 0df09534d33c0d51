"""The gap between women's and men's hiring salaries.

Comparable hires share occupation and schooling. A separate intercept for each
such group is the same as measuring every value from its group's mean, so the
fit needs only co-moments within groups, which Spark combines map-side; no
matrix grows with the number of occupations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.parsing import parse_decimal_comma, parse_decimal_comma_int, parse_year_month

MAN, WOMAN = 1, 3
#: Entered where the salary isn't known.
FILLER_SALARY = 999999.99
#: A regressor counts as explained by others if less than this share of its variation is left.
_LEAST_SHARE = 1e-10


def hiring_wage_gap(bronze: DataFrame) -> DataFrame:
    """Per year: hires compared, and women's mean logarithm of salary minus
    men's, raw and adjusted.

    The adjusted gap is the coefficient of being a woman in a least-squares fit
    that also has age, contract hours and an intercept for each occupation and
    schooling (NULL being a value). It is NULL where the data don't determine
    it, for example if no group has both women and men.
    """
    hires = bronze.where((F.col("saldomovimentacao") == 1) & F.col("sexo").isin(MAN, WOMAN)).select(
        F.year(parse_year_month("competenciamov")).alias("ano"),
        "cbo2002ocupacao",
        "graudeinstrucao",
        (F.col("sexo") == WOMAN).cast("double").alias("w"),
        F.col("idade").cast("double").alias("a"),
        parse_decimal_comma_int("horascontratuais").cast("double").alias("h"),
        parse_decimal_comma("salario").alias("salary"),
    )
    hires = hires.dropna(subset=["ano", "a", "h", "salary"]).where((F.col("salary") > 0) & (F.col("salary") != FILLER_SALARY))
    hires = hires.withColumn("y", F.ln("salary"))

    pairs = ["ww", "wa", "wh", "aa", "ah", "hh", "wy", "ay", "hy"]
    groups = hires.groupBy("ano", "cbo2002ocupacao", "graudeinstrucao").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("w").alias("women"),
        F.sum("y").alias("y"),
        F.sum(F.col("w") * F.col("y")).alias("women_y"),
        *[(F.covar_pop(p[0], p[1]) * F.count(F.lit(1))).alias(p) for p in pairs],
    )
    year = groups.groupBy("ano").agg(*[F.sum(c).alias(c) for c in ["n", "women", "y", "women_y", *pairs]])

    def without(left: str, right: str, by: Column, by_left: Column, by_right: Column) -> Column:
        """The co-moment of two values once what ``by`` explains is taken out."""
        return F.col(left + right) - F.when(by > 0, by_left * by_right / by).otherwise(0.0)

    # take age out of all others, then hours out of being a woman and salary
    year = year.select("*", *[without(l, r, F.col("aa"), F.col(x), F.col(z)).alias(f"{l}{r}_a") for l, r, x, z in [
        ("w", "w", "wa", "wa"), ("w", "h", "wa", "ah"), ("h", "h", "ah", "ah"), ("w", "y", "wa", "ay"), ("h", "y", "ah", "ay")
    ]])
    hours_left = F.col("hh_a") > _LEAST_SHARE * F.col("hh")
    spread = F.col("ww_a") - F.when(hours_left, F.col("wh_a") * F.col("wh_a") / F.col("hh_a")).otherwise(0.0)
    shared = F.col("wy_a") - F.when(hours_left, F.col("wh_a") * F.col("hy_a") / F.col("hh_a")).otherwise(0.0)
    men = F.col("n") - F.col("women")
    raw = F.col("women_y") / F.col("women") - (F.col("y") - F.col("women_y")) / men
    return year.select(
        "ano",
        F.col("n").alias("contratacoes"),
        F.when((F.col("women") > 0) & (men > 0), raw).alias("diferenca_bruta"),
        F.when(spread > _LEAST_SHARE * F.col("ww"), shared / spread).alias("diferenca_ajustada"),
    )
