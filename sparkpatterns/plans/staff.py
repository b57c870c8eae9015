"""Staff and departments: reporting lines, salary rankings, medians, bands and budgets.

One department is very large and manager fan-out is heavily skewed, so per-department work
is done with aggregates joined back (or value-bucketed ordered scans) rather than windows
partitioned by department.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpatterns.operators.hierarchy import chain_to_root, totals_below
from sparkpatterns.operators.ordered import id_bucket, prefix_scan
from sparkpatterns.operators.ranking import dense_top_k
from sparkpatterns.operators.spines import literal_column
from sparkpatterns.sources import read_table


def _employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee")


#: Tasks over which the rows of one department are spread in a join.
SALTS = 32


def managers_with_reports(spark: SparkSession, data_dir: str, min_reports: int = 5) -> DataFrame:
    """Employees who directly manage at least ``min_reports`` employees (namesakes stay apart).

    Reports are counted by a partial aggregate, which absorbs the skewed fan-out.
    """
    emp = _employee(spark, data_dir)
    reports = (
        emp.where(F.col("manager_id").isNotNull())
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_reports)
    )
    return emp.join(reports, "employee_id", "left_semi").select("employee_id", "name")


MANAGERS_WITH_REPORTS_SQL = """
SELECT employee_id, name FROM employee
WHERE employee_id IN (SELECT manager_id FROM employee WHERE manager_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5)
"""


def employee_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with its department's name, NULL when the department is missing or unknown."""
    emp = _employee(spark, data_dir).select("employee_id", "name", "department_id")
    dept = read_table(spark, data_dir, "department").select(F.col("id"), F.col("name").alias("department_name"))
    return emp.join(dept, emp.department_id == dept.id, "left").select(
        "employee_id", "name", "department_id", "department_name"
    )


EMPLOYEE_WITH_DEPARTMENT_SQL = """
SELECT e.employee_id, e.name, e.department_id, d.name AS department_name
FROM employee e LEFT JOIN department d ON d.id = e.department_id
"""


def employees_with_condition_prefix(spark: SparkSession, data_dir: str, prefix: str = "DIAB1") -> DataFrame:
    """Employees with a space-separated condition code starting with ``prefix`` (case-sensitive)."""
    cond = F.col("conditions")
    hit = cond.startswith(prefix) | cond.contains(" " + prefix)
    return _employee(spark, data_dir).where(hit).select("employee_id", "name", "conditions")


EMPLOYEES_WITH_CONDITION_PREFIX_SQL = """
SELECT employee_id, name, conditions FROM employee
WHERE starts_with(conditions, 'DIAB1') OR contains(conditions, ' DIAB1')
"""


def employee_bonus(spark: SparkSession, data_dir: str, excluded_initial: str = "M") -> DataFrame:
    """The salary as bonus when the id is odd and the name does not start with ``excluded_initial``."""
    emp = _employee(spark, data_dir)
    rule = (F.col("employee_id") % 2 != 0) & (F.substring("name", 1, 1) != excluded_initial)
    return emp.select("employee_id", F.when(rule, F.col("salary")).otherwise(F.lit(0)).cast("long").alias("bonus"))


EMPLOYEE_BONUS_SQL = """
SELECT employee_id, CASE WHEN employee_id % 2 <> 0 AND substring(name, 1, 1) <> 'M' THEN salary ELSE 0 END::BIGINT AS bonus
FROM employee
"""


def nth_highest_salary(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n``-th highest distinct salary as one row; NULL when there are fewer. ``n`` >= 1.

    The distinct salaries are reduced by a partial aggregate and the ``n``-th is taken by a
    bounded top-n, with no global sort.
    """
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    salaries = _employee(spark, data_dir).where(F.col("salary").isNotNull()).select("salary").distinct()
    nth = salaries.orderBy(F.col("salary").desc()).offset(n - 1).limit(1)
    return nth.agg(F.max("salary").cast("long").alias("salary"))


NTH_HIGHEST_SALARY_SQL = """
SELECT max(salary)::BIGINT AS salary FROM (
  SELECT DISTINCT salary FROM employee WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 1 OFFSET 1)
"""


def _known_department_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    emp = _employee(spark, data_dir).where(F.col("salary").isNotNull())
    dept = read_table(spark, data_dir, "department").select(F.col("id"), F.col("name").alias("department"))
    return emp.join(dept, emp.department_id == dept.id).select(
        "department", "department_id", "employee_id", F.col("name").alias("employee"), "salary"
    )


def department_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid their department's highest salary, ties included.

    The maximum per department is an aggregate joined back on ``(department_id, salary)``.
    """
    staff = _known_department_staff(spark, data_dir)
    best = staff.groupBy("department_id").agg(F.max("salary").alias("salary"))
    return staff.join(best, ["department_id", "salary"], "left_semi").select(
        "department", "employee_id", "employee", "salary"
    )


DEPARTMENT_TOP_EARNERS_SQL = """
WITH s AS (SELECT d.name AS department, e.department_id, e.employee_id, e.name AS employee, e.salary
           FROM employee e JOIN department d ON d.id = e.department_id WHERE e.salary IS NOT NULL)
SELECT department, employee_id, employee, salary FROM s
WHERE (department_id, salary) IN (SELECT department_id, max(salary) FROM s GROUP BY 1)
"""


def department_top3_salaries(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Employees whose salary is among the ``n`` highest distinct salaries of their department."""
    staff = _known_department_staff(spark, data_dir)
    return dense_top_k(staff, ["department_id"], "salary", n).select("department", "employee_id", "employee", "salary")


DEPARTMENT_TOP3_SALARIES_SQL = """
WITH s AS (SELECT d.name AS department, e.department_id, e.employee_id, e.name AS employee, e.salary,
                  dense_rank() OVER (PARTITION BY e.department_id ORDER BY e.salary DESC) AS r
           FROM employee e JOIN department d ON d.id = e.department_id WHERE e.salary IS NOT NULL)
SELECT department, employee_id, employee, salary FROM s WHERE r <= 3
"""


def _salary_boundaries(emp: DataFrame, parts: int, boundaries: Sequence[int]) -> DataFrame:
    """Employees at the given boundaries (1 .. parts - 1) of their department, cut into ``parts``
    by salary, then id: the positions from ``b * size / parts`` to one beyond.

    Salaries are counted per department first. Only the employees who earn a salary that holds a
    boundary are then numbered, so a large department is never sorted as a whole.
    """
    emp = emp.where(F.col("salary").isNotNull()).select("employee_id", "department_id", "salary")
    counts = emp.groupBy("department_id", "salary").agg(F.count(F.lit(1)).alias("n"))
    dept = Window.partitionBy("department_id")
    upto = dept.orderBy("salary").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.select(
        F.col("department_id").alias("_d"),
        F.col("salary").alias("_s"),
        (F.sum("n").over(upto) - F.col("n")).alias("before"),
        F.sum("n").over(upto).alias("upto"),
        F.sum("n").over(dept).alias("size"),
    ).withColumn("boundary", F.explode(F.array(*[F.lit(b) for b in boundaries])))
    reached = F.col("boundary") * F.col("size")
    wanted = placed.withColumn("low", F.ceil(reached / parts)).withColumn("high", F.floor(reached / parts) + 1)
    wanted = wanted.where((F.col("before") < F.col("high")) & (F.col("upto") >= F.col("low")))
    ties = Window.partitionBy("department_id", "salary", "boundary").orderBy("employee_id")
    found = emp.join(wanted, emp["department_id"].eqNullSafe(wanted["_d"]) & (emp["salary"] == wanted["_s"]))
    ranked = found.withColumn("position", F.col("before") + F.row_number().over(ties))
    return ranked.where(F.col("position").between(F.col("low"), F.col("high")))


def median_salary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The middle one (odd size) or two (even size) employees per department by salary, then id."""
    return _salary_boundaries(_employee(spark, data_dir), 2, [1]).select("employee_id", "department_id", "salary")


def department_salary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one or two employees at each quartile boundary of their department by salary, then id.

    In a small department one employee can stand at several boundaries.
    """
    return _salary_boundaries(_employee(spark, data_dir), 4, [1, 2, 3]).select(
        "employee_id", "department_id", F.col("boundary").alias("quartile"), "salary"
    )


MEDIAN_SALARY_ROWS_SQL = """
WITH r AS (SELECT employee_id, department_id, salary,
                  row_number() OVER (PARTITION BY department_id ORDER BY salary, employee_id) AS k,
                  count(*) OVER (PARTITION BY department_id) AS c
           FROM employee WHERE salary IS NOT NULL)
SELECT employee_id, department_id, salary FROM r
WHERE (c % 2 = 1 AND k = (c + 1) // 2) OR (c % 2 = 0 AND k IN (c // 2, c // 2 + 1))
"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee with the number of employees in its department (NULL is one department).

    Sizes are an aggregate joined back, not a window. The join key has a salt, and each size is
    repeated per salt, so the employees of a large department meet it in many tasks.
    """
    emp = _employee(spark, data_dir).select("employee_id", "department_id")
    sizes = emp.groupBy("department_id").agg(F.count(F.lit(1)).alias("team_size"))
    sizes = sizes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = emp.withColumn("salt", F.pmod(F.hash("employee_id"), F.lit(SALTS)))
    same = salted["department_id"].eqNullSafe(sizes["department_id"]) & (salted["salt"] == sizes["salt"])
    return salted.join(sizes, same).select("employee_id", "team_size")


DEPARTMENT_HEADCOUNT_SQL = """
SELECT employee_id, (count(*) OVER (PARTITION BY department_id))::BIGINT AS team_size FROM employee
"""


BANDS = ("Low Salary", "Average Salary", "High Salary")


def salary_bands(spark: SparkSession, data_dir: str, low: int = 20000, high: int = 50000) -> DataFrame:
    """Employees below ``low``, above ``high``, and in between (bounds and NULLs included).

    Always three rows; empty bands count 0.
    """
    s = F.col("salary")
    band = F.when(s < low, BANDS[0]).when(s > high, BANDS[2]).otherwise(BANDS[1])
    counts = _employee(spark, data_dir).groupBy(band.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1).select(literal_column(BANDS, "category"))
    return spine.join(counts, "category", "left").select(
        "category", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("accounts_count")
    )


SALARY_BANDS_SQL = """
WITH b AS (SELECT CASE WHEN salary < 20000 THEN 'Low Salary' WHEN salary > 50000 THEN 'High Salary'
                       ELSE 'Average Salary' END AS category FROM employee)
SELECT c.category, (SELECT count(*) FROM b WHERE b.category = c.category)::BIGINT AS accounts_count
FROM (VALUES ('Low Salary'), ('Average Salary'), ('High Salary')) c(category)
"""


def swap_adjacent_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments 1 and 2, 3 and 4, ... swap names; an odd last department keeps its own."""
    dept = read_table(spark, data_dir, "department").select("id", "name")
    partner = dept.select(
        F.when(F.col("id") % 2 != 0, F.col("id") + 1).otherwise(F.col("id") - 1).alias("pid"),
        F.col("name").alias("pname"),
    )
    # A partner row (pid, pname) carries the name that department pid receives.
    return dept.join(partner, dept.id == partner.pid, "left").select(
        "id", F.coalesce(F.col("pname"), F.col("name")).alias("name")
    )


SWAP_ADJACENT_DEPARTMENTS_SQL = """
SELECT d.id, coalesce(p.name, d.name) AS name
FROM department d LEFT JOIN department p ON p.id = CASE WHEN d.id % 2 <> 0 THEN d.id + 1 ELSE d.id - 1 END
"""


def tiered_hiring_budget(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[str] = ("Senior", "Junior"),
    budget: int = 70000,
) -> DataFrame:
    """How many candidates of each tier are hired, cheapest first, from one shared budget.

    Tiers are served in order; a tier hires while the running sum of its salaries fits the
    budget left by earlier tiers. Candidates are first reduced to ``(tier, salary, count)``,
    so the running sums run over distinct salaries (an ordered scan bucketed by salary range)
    and a tied salary group is cut arithmetically. One row per tier, in tier order, 0 when none is hired.
    """
    cands = (
        _employee(spark, data_dir)
        .where(F.col("salary").isNotNull() & F.col("experience").isin(list(tiers)))
        .groupBy("experience", "salary")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # Running cost per tier over salary buckets, so a tier with very many distinct salaries is
    # still scanned by many tasks.
    cands = prefix_scan(
        cands,
        order_by=[F.col("salary")],
        buckets=[id_bucket("salary")],
        partition_by=["experience"],
        sums={"spent_upto": F.col("salary") * F.col("c")},
        position=None,
    ).withColumn("spent_before", F.col("spent_upto") - F.col("salary") * F.col("c"))

    # The budget left for a tier is the budget minus what earlier tiers spent: a scalar
    # subquery per earlier tier, each evaluated once.
    left = F.lit(budget).cast("long")
    results = []
    for i, tier in enumerate(tiers):
        tier_rows = cands.where(F.col("experience") == tier).withColumn("left", left)
        room = F.col("left") - F.col("spent_before")
        fits = F.when(F.col("salary") <= 0, F.col("c")).otherwise(F.least(F.col("c"), F.floor(room / F.col("salary"))))
        hired = F.when(room < 0, F.lit(0)).otherwise(F.greatest(fits, F.lit(0))).cast("long")
        step = tier_rows.agg(
            F.coalesce(F.sum(hired), F.lit(0)).alias("hired"),
            F.coalesce(F.sum(hired * F.col("salary")), F.lit(0)).alias("spent"),
        )
        results.append(step.select(F.lit(i).alias("_i"), F.lit(tier).alias("experience"), F.col("hired").cast("long").alias("accepted_candidates")))
        left = left - step.select("spent").scalar()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.orderBy("_i").select("experience", "accepted_candidates")


TIERED_HIRING_BUDGET_SQL = """
WITH s AS (SELECT salary, sum(salary) OVER (ORDER BY salary, employee_id) AS run FROM employee
           WHERE experience = 'Senior' AND salary IS NOT NULL),
     sh AS (SELECT count(*) AS n, coalesce(sum(salary), 0) AS spent FROM s WHERE run <= 70000),
     j AS (SELECT salary, sum(salary) OVER (ORDER BY salary, employee_id) AS run FROM employee
           WHERE experience = 'Junior' AND salary IS NOT NULL),
     jh AS (SELECT count(*) AS n FROM j WHERE run <= 70000 - (SELECT spent FROM sh))
SELECT 'Senior' AS experience, n::BIGINT AS accepted_candidates FROM sh
UNION ALL SELECT 'Junior', n::BIGINT FROM jh
"""


def approx_department_median_salary(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median salary per department (NULL department is a group) from a mergeable
    quantile sketch: the rank error is at most about ``count / accuracy``.

    The sketch is built per task and merged, so the very large department costs no more
    shuffle than any other.
    """
    emp = _employee(spark, data_dir).where(F.col("salary").isNotNull())
    return emp.groupBy("department_id").agg(
        F.percentile_approx("salary", 0.5, accuracy).cast("long").alias("median_salary")
    )


def reporting_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each employee, the number of manager links to the top of its chain and that top.

    Looping chains give NULLs. See :func:`chain_to_root` for the pointer-jumping plan.
    """
    emp = _employee(spark, data_dir).select("employee_id", "manager_id")
    return chain_to_root(emp, "employee_id", "manager_id")


def payroll_below_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every employee with somebody below it: its direct reports, all employees below it at any
    level, and the sum of their salaries. Members of a loop are below each other.

    See :func:`totals_below` for the plan.
    """
    below = totals_below(_employee(spark, data_dir), "employee_id", "manager_id", "salary")
    return below.select(
        "employee_id", F.col("direct").alias("direct_reports"), F.col("below").alias("all_reports"), F.col("total").alias("payroll")
    )
