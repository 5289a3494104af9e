"""Jobs over employees (``staff``) and their ``departments``.

``departments`` is a small dimension; Spark broadcasts it from its measured
size, and adaptive execution handles a hot department id on the staff side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.cleaning import drop_missing, fill_missing, impute_mean
from strata.operators.relational import equi_join, grouped_stats, unmatched_rows
from strata.session import load_table
from strata.sources.memory import table_from_pandas

STAFF_COLUMNS = ["emp_id", "name", "dept_id", "age", "experience", "salary"]
JOIN_COLUMNS = ["emp_id", "name", "dept_id", "salary", "dept_name", "region"]


def read_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "staff")


def read_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "departments")


# --------------------------------------------------------------------------
# Missing values

STAFF_NO_MISSING_SQL = """
SELECT * FROM staff WHERE emp_id IS NOT NULL AND name IS NOT NULL AND dept_id IS NOT NULL
  AND age IS NOT NULL AND experience IS NOT NULL AND salary IS NOT NULL
"""
STAFF_NOT_EMPTY_SQL = """
SELECT * FROM staff WHERE NOT (emp_id IS NULL AND name IS NULL AND dept_id IS NULL
  AND age IS NULL AND experience IS NULL AND salary IS NULL)
"""
STAFF_AT_LEAST_FOUR_PRESENT_SQL = """
SELECT * FROM staff WHERE (CAST(emp_id IS NOT NULL AS INT) + CAST(name IS NOT NULL AS INT)
  + CAST(dept_id IS NOT NULL AS INT) + CAST(age IS NOT NULL AS INT)
  + CAST(experience IS NOT NULL AS INT) + CAST(salary IS NOT NULL AS INT)) >= 4
"""
STAFF_WITH_EXPERIENCE_SQL = "SELECT * FROM staff WHERE experience IS NOT NULL"
STAFF_FILLED_SQL = """
SELECT emp_id, name, dept_id, age, coalesce(experience, 0) AS experience, coalesce(salary, 0) AS salary FROM staff
"""
STAFF_MEAN_IMPUTED_SQL = """
SELECT emp_id, age, experience, salary,
       coalesce(CAST(age AS DOUBLE), (SELECT avg(CAST(age AS DOUBLE)) FROM staff)) AS age_imputed,
       coalesce(CAST(experience AS DOUBLE), (SELECT avg(CAST(experience AS DOUBLE)) FROM staff)) AS experience_imputed,
       coalesce(CAST(salary AS DOUBLE), (SELECT avg(CAST(salary AS DOUBLE)) FROM staff)) AS salary_imputed
FROM staff
"""


def staff_drop_any_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with no missing value in any column."""
    return drop_missing(read_staff(spark, tables_dir), how="any")


def staff_drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows with at least one present value."""
    return drop_missing(read_staff(spark, tables_dir), how="all")


def staff_drop_sparse_rows(spark: SparkSession, tables_dir: str, threshold: int = 4) -> DataFrame:
    """Staff rows with at least ``threshold`` present values."""
    return drop_missing(read_staff(spark, tables_dir), thresh=threshold)


def staff_drop_missing_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows whose experience is known."""
    return drop_missing(read_staff(spark, tables_dir), how="any", subset=["experience"])


def staff_fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing experience and salary read as zero; types unchanged."""
    return fill_missing(read_staff(spark, tables_dir), 0, subset=["experience", "salary"])


def staff_impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-imputed double copies of age, experience and salary."""
    df = read_staff(spark, tables_dir).select("emp_id", "age", "experience", "salary")
    return impute_mean(df, ["age", "experience", "salary"])


# --------------------------------------------------------------------------
# Aggregates and joins

DEPARTMENT_SALARY_SQL = """
SELECT dept_id, count(*) AS staff, sum(salary) AS salary_sum, avg(salary) AS salary_mean,
       min(salary) AS salary_min, max(salary) AS salary_max
FROM staff GROUP BY dept_id
"""


def department_salary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff count and salary statistics per department id (NULL and unknown
    ids included)."""
    return grouped_stats(read_staff(spark, tables_dir), ["dept_id"], "salary", "salary", count_name="staff")


def _join_sql(kind: str, key: str) -> str:
    return f"""
SELECT s.emp_id, s.name, {key} AS dept_id, s.salary, d.dept_name, d.region
FROM staff s {kind} JOIN departments d ON s.dept_id = d.dept_id
"""


STAFF_DEPARTMENT_INNER_SQL = _join_sql("INNER", "s.dept_id")
STAFF_DEPARTMENT_LEFT_SQL = _join_sql("LEFT", "s.dept_id")
STAFF_DEPARTMENT_RIGHT_SQL = _join_sql("RIGHT", "coalesce(s.dept_id, d.dept_id)")
STAFF_DEPARTMENT_FULL_SQL = _join_sql("FULL", "coalesce(s.dept_id, d.dept_id)")

STAFF_WITHOUT_DEPARTMENT_SQL = """
SELECT emp_id, name, dept_id FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = s.dept_id)
"""


def staff_with_departments(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    staff = read_staff(spark, tables_dir).select("emp_id", "name", "dept_id", "salary")
    depts = read_departments(spark, tables_dir).select("dept_id", "dept_name", "region")
    return equi_join(staff, depts, "dept_id", how, JOIN_COLUMNS)


def staff_department_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paired with their department, matches only."""
    return staff_with_departments(spark, tables_dir, "inner")


def staff_department_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee, with department name and region where one matches."""
    return staff_with_departments(spark, tables_dir, "left")


def staff_department_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every department with its employees, departments without staff included."""
    return staff_with_departments(spark, tables_dir, "right")


def staff_department_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All employees and all departments, matched where dept_id agrees."""
    return staff_with_departments(spark, tables_dir, "full")


def staff_without_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose department id matches no department, NULL ids included."""
    staff = read_staff(spark, tables_dir).select("emp_id", "name", "dept_id")
    return unmatched_rows(staff, read_departments(spark, tables_dir), "dept_id")


STAFF_BADGE_SQL = "SELECT emp_id, name || CAST(emp_id AS VARCHAR) AS label FROM staff"


def staff_badge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label: the name immediately followed by the numeric id."""
    df = read_staff(spark, tables_dir)
    return df.select("emp_id", F.concat(F.col("name"), F.col("emp_id").cast("string")).alias("label"))


# --------------------------------------------------------------------------
# Salary model

SALARY_REGRESSION_SQL = """
WITH rows AS (
    SELECT CAST(age AS DOUBLE) AS a, CAST(experience AS DOUBLE) AS e, CAST(salary AS DOUBLE) AS y,
           emp_id % 4 = 0 AS is_test
    FROM staff WHERE age IS NOT NULL AND experience IS NOT NULL AND salary IS NOT NULL
), m AS (
    SELECT count(*) AS n, avg(a) AS ma, avg(e) AS me, avg(y) AS my,
           var_pop(a) AS caa, var_pop(e) AS cee, covar_pop(a, e) AS cae,
           covar_pop(a, y) AS cay, covar_pop(e, y) AS cey
    FROM rows WHERE NOT is_test
), b AS (
    SELECT n, (cee * cay - cae * cey) / (caa * cee - cae * cae) AS ba,
              (caa * cey - cae * cay) / (caa * cee - cae * cae) AS be, ma, me, my FROM m
), coef AS (SELECT n, my - ba * ma - be * me AS b0, ba, be FROM b)
SELECT coef.n AS train_rows, count(*) AS test_rows, b0 AS intercept, ba AS coef_age, be AS coef_experience,
       avg(abs(y - (b0 + ba * a + be * e))) AS mae, avg((y - (b0 + ba * a + be * e)) * (y - (b0 + ba * a + be * e))) AS mse
FROM rows, coef WHERE is_test
GROUP BY coef.n, b0, ba, be
"""


def salary_experience_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares salary ~ age + experience on training staff (emp_id % 4
    != 0), scored on the rest. The normal-equation solver needs one pass to
    gather the small Gram matrix; only coefficients reach the driver."""
    df = read_staff(spark, tables_dir).where(
        F.col("age").isNotNull() & F.col("experience").isNotNull() & F.col("salary").isNotNull()
    )
    rows = VectorAssembler(inputCols=["age", "experience"], outputCol="features").transform(
        df.withColumn("label", F.col("salary").cast("double"))
    )
    train = rows.where(F.col("emp_id") % 4 != 0)
    test = rows.where(F.col("emp_id") % 4 == 0)
    model = LinearRegression(solver="normal", regParam=0.0, fitIntercept=True, standardization=False).fit(train)
    err = F.col("label") - F.col("prediction")
    scored = model.transform(test).agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse")
    )
    coef = model.coefficients.toArray()
    return scored.select(
        F.lit(model.summary.numInstances).cast("long").alias("train_rows"), "test_rows",
        F.lit(float(model.intercept)).alias("intercept"),
        F.lit(float(coef[0])).alias("coef_age"), F.lit(float(coef[1])).alias("coef_experience"),
        "mae", "mse",
    )


PAY_PLAN_COSTS_SQL = """
WITH plan(from_years, raise_percent) AS (VALUES (0, 4.0::DOUBLE), (5, 3.0::DOUBLE), (15, 2.0::DOUBLE)),
s AS (SELECT d.dept_id, s.salary, s.emp_id,
             s.salary * (1 + coalesce((SELECT p.raise_percent FROM plan AS p WHERE p.from_years <= s.experience
                                       ORDER BY p.from_years DESC LIMIT 1), 0) / 100) AS planned
      FROM staff AS s LEFT JOIN departments AS d ON s.dept_id = d.dept_id),
t AS (SELECT dept_id, count(*) AS staff, sum(salary) AS payroll, sum(planned) AS planned_payroll FROM s GROUP BY dept_id)
SELECT d.dept_id, d.dept_name, coalesce(t.staff, 0) AS staff, CAST(coalesce(t.payroll, 0) AS BIGINT) AS payroll,
       coalesce(t.planned_payroll, 0) AS planned_payroll, d.budget, coalesce(t.planned_payroll, 0) > d.budget AS over_budget
FROM departments AS d FULL JOIN t ON d.dept_id = t.dept_id
"""
PAY_PLAN = {"from_years": [0, 5, 15], "raise_percent": [4.0, 3.0, 2.0]}


def plan_costs(staff: DataFrame, departments: DataFrame, plan: dict[str, list]) -> DataFrame:
    """Payroll of each department before and after a pay plan, beside its budget.

    ``plan`` comes as columns: raises in percent by the years of experience from which they
    apply. Staff of no known department share one row without a department."""
    spark = staff.sparkSession
    steps = table_from_pandas(spark, pd.DataFrame(plan), "from_years int, raise_percent double")
    # Each step ends where the next begins. The plan is as small as its caller made it.
    ends = F.lead("from_years", 1, 2**31 - 1).over(Window.orderBy("from_years"))
    steps = F.broadcast(steps.withColumn("to_years", ends))
    years = F.col("experience")
    raised = staff.select("dept_id", "salary", "experience").join(
        steps, (years >= F.col("from_years")) & (years < F.col("to_years")), "left")
    planned = F.col("salary") * (1 + F.coalesce("raise_percent", F.lit(0.0)) / 100)
    totals = raised.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("staff"), F.sum("salary").alias("payroll"), F.sum(planned).alias("planned_payroll"))
    joined = totals.join(departments.select("dept_id", "dept_name", "budget", F.lit(True).alias("known")), "dept_id", "full")
    known = F.when(F.col("known"), F.col("dept_id"))
    costs = joined.groupBy(known.alias("dept_id"), "dept_name", "budget").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("staff", "payroll", "planned_payroll")])
    return costs.select("dept_id", "dept_name", "staff", "payroll", "planned_payroll", "budget",
                        (F.col("planned_payroll") > F.col("budget")).alias("over_budget"))


def pay_plan_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What raises of 4, 3 and 2 percent, by years of experience, cost each department."""
    return plan_costs(load_table(spark, tables_dir, "staff"), load_table(spark, tables_dir, "departments"), PAY_PLAN)
