-- Runs of the lines matching the LIKE pattern '1%5', case ignored, trailing spaces removed.
SELECT job, line, start_time, finish_time, setup_time, active_time
FROM job_runs WHERE rtrim(line) ILIKE '1%5'
