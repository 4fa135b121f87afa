-- The free stretches of every pool: a sweep in which ranges cover addresses and each use blocks one.
WITH texts AS (
    SELECT id AS network_id, unnest([[r.first, r.last] FOR r IN ip_ranges]) AS ends, 1 AS cover FROM networks
    UNION ALL SELECT id, unnest([[ip, ip] FOR ip IN list_concat(vips, [gateway])]), 0 FROM networks
    UNION ALL SELECT lease.network_id, [lease.ip, lease.ip], 0 FROM (SELECT unnest(leases) AS lease FROM nodes)
), spans AS (
    SELECT network_id, cover, [
        list_reduce(string_split(ip, '.')::BIGINT[], lambda number, octet: number * 256 + octet)
        FOR ip IN ends IF regexp_full_match(ip || '.', '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){4}')
    ] AS bounds
    FROM texts
), changes AS (
    SELECT network_id, cover, unnest([bounds[1], bounds[2] + 1]) AS address, unnest([1, -1]) AS sign
    FROM spans
    WHERE bounds[1] <= bounds[2]
), swept AS (
    SELECT network_id, address,
           sum(sum(sign * cover)) OVER w > 0 AND sum(sum(sign * (1 - cover))) OVER w = 0 AS is_free
    FROM changes
    GROUP BY network_id, address
    WINDOW w AS (PARTITION BY network_id ORDER BY address)
), turns AS (
    FROM swept QUALIFY is_free IS DISTINCT FROM lag(is_free) OVER (PARTITION BY network_id ORDER BY address)
), runs AS (
    SELECT network_id, address AS lo, lead(address) OVER (PARTITION BY network_id ORDER BY address) - 1 AS hi
    FROM turns
    QUALIFY is_free
)
SELECT network_id, concat_ws('.', lo >> 24, (lo >> 16) & 255, (lo >> 8) & 255, lo & 255) AS first_ip,
       concat_ws('.', hi >> 24, (hi >> 16) & 255, (hi >> 8) & 255, hi & 255) AS last_ip, hi - lo + 1 AS size
FROM runs
