"""Reference SQL (DuckDB) for the employee queries, over a ``staff_lines`` view."""

from __future__ import annotations

from ledgerline.plans.sql_common import as_double, as_exact, as_long, records, round_ratio

PARSED_STAFF_LINES = f"""
SELECT file, line_no, line, n, {as_long('v[1]')} AS employee_id, v[2] AS name, {as_long('v[3]')} AS age, v[4] AS gender,
       v[5] AS department, v[6] AS job_title, {as_long('v[7]')} AS experience_years, v[8] AS education_level,
       v[9] AS location, {as_double('v[10]')} AS salary, {as_exact('v[10]')} AS salary_exact
FROM ({records('staff_lines', ('Employee_ID',))})"""

_VALID = f"""
SELECT * FROM ({PARSED_STAFF_LINES})
WHERE n >= 10 AND employee_id IS NOT NULL AND age IS NOT NULL AND experience_years IS NOT NULL AND salary IS NOT NULL"""

INGEST_EMPLOYEES_SQL = f"""
SELECT file, line_no, employee_id, name, age, gender, department, job_title, experience_years, education_level,
       location, salary FROM ({_VALID})"""

REJECTED_EMPLOYEE_LINES_SQL = f"""
SELECT file, line_no, line, CASE WHEN n < 10 THEN 'short' ELSE 'bad_number' END AS reason
FROM ({PARSED_STAFF_LINES})
WHERE n < 10 OR employee_id IS NULL OR age IS NULL OR experience_years IS NULL OR salary IS NULL"""

DEPT_SALARY_SUMMARY_SQL = f"""
SELECT department AS Department, {round_ratio('sum(salary_exact)', 'count(*)', 2)} AS Average_Salary
FROM ({_VALID}) GROUP BY department"""

DEPT_LOCATION_SALARY_SQL = f"""
SELECT department, location, count(*) AS employees, {round_ratio('sum(salary_exact)', 'count(*)', 2)} AS average_salary
FROM ({_VALID}) GROUP BY department, location"""
