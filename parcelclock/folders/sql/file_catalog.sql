WITH named AS (
    SELECT *, regexp_extract(file_path, '^(.*)/', 1) AS folder,
           regexp_extract(file_path, '[^/]*$') AS file_name,
           regexp_extract(file_path, '\.(csv|xlsx)$', 1) AS file_format
    FROM export_files
)
SELECT file_path, folder, file_name, file_format, octet_length(content) AS size_bytes,
       [
           entry[1]
           FOR entry IN [['action_plan', '省区'], ['all_routes', '全量线路'],
                         ['route_perf', '城市线路'], ['stage_delay', '延误量']]
           IF contains(file_name, entry[2])
       ] AS roles,
       if(length(regexp_replace(file_name, '\.xlsx$', '.csv')) < 15, 'daily', 'period') AS horizon
FROM named
WHERE file_format <> '' AND regexp_matches(folder, '(^|/)(day|week|report)$')
