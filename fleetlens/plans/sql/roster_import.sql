-- The reasons for which each uploaded roster row is rejected.
WITH judged AS (
    SELECT id, sheet, nullif(lower(mac), '') AS mac, list_sort(list_distinct([
        if(regexp_full_match(name, '[^[:space:]~#^$@%&!、\\/*]+'), NULL, 'bad_name'),
        if(regexp_full_match(ip || '.', '((25[0-5]|2[0-4]\d|[01]?\d?\d)\.){4}'), NULL, 'bad_ip'),
        if(regexp_full_match(mp_ip || '.', '((25[0-5]|2[0-4]\d|[01]?\d?\d)\.){4}'), NULL, 'bad_mp_ip'),
        if(regexp_full_match(mac || ':', '([[:xdigit:]]{2}:){6}'), NULL, 'bad_mac'),
        if(name != '' AND count(*) OVER (PARTITION BY name) > 1, 'repeated_name', NULL),
        if(ip != '' AND count(*) OVER (PARTITION BY ip) > 1, 'repeated_ip', NULL),
        if(mp_ip != '' AND count(*) OVER (PARTITION BY mp_ip) > 1, 'repeated_mp_ip', NULL),
        if(mac != '' AND count(*) OVER (PARTITION BY lower(mac)) > 1, 'repeated_mac', NULL)
    ])) AS reasons
    FROM roster
)
SELECT id, mac, reasons, len(reasons) = 0 AS accepted FROM judged WHERE sheet IS NOT NULL
