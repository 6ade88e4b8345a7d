WITH files AS (
    SELECT file_name, regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS lines
    FROM roster_files
), lines AS (
    SELECT
        file_name, lines[1] AS header, unnest(lines) AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM files
), records AS (
    SELECT
        file_name, header, line_no,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM lines
    WHERE line_no > 1 AND line <> ''
), branches AS (
    SELECT
        fields[1] AS branch_id, fields[2] AS branch_name, fields[3] AS city, fields[4] AS region,
        fields[5] AS division
    FROM records
    WHERE header = 'Branch_ID,Branch_Name,City,Region,Division' AND len(fields) = 5
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name, line_no) = 1
), employees AS (
    SELECT file_name, fields[1] AS employee_id, fields[2] AS branch_id, fields[3] AS name
    FROM records
    WHERE header = 'Employee_ID,Branch_ID,Name' AND len(fields) = 3
)
SELECT * FROM employees LEFT JOIN branches USING (branch_id)
