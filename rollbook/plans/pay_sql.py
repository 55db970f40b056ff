"""DuckDB reference queries for the pay jobs that produce exact results."""

ANNUAL_COMPENSATION = """
SELECT employee_id, monthly_salary, bonus_percent,
       CASE WHEN monthly_salary > 0 AND bonus_percent BETWEEN 0 AND 100 THEN CAST(
           CAST(monthly_salary AS DECIMAL(24, 2)) * 12 * (1 + bonus_percent * 0.01)
           AS DECIMAL(30, 6)) END AS compensation
FROM pay_inputs
"""

COMPENSATION_TOTALS = f"""
SELECT CASE WHEN monthly_salary <= 0 THEN 'bad_salary'
            WHEN bonus_percent < 0 OR bonus_percent > 100 THEN 'bad_percent'
            WHEN compensation IS NULL THEN 'missing_input' ELSE 'valid' END AS status,
       count(*) AS submissions, count(DISTINCT employee_id) AS employees,
       CAST(12 * sum(monthly_salary) FILTER (WHERE compensation IS NOT NULL) AS DECIMAL(38, 2))
           AS base_total,
       sum(compensation) AS compensation_total
FROM ({ANNUAL_COMPENSATION}) GROUP BY 1
"""
