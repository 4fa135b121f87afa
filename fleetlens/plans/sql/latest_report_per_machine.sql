-- Each machine's newest report, and how many it sent.
SELECT *, count(*) OVER (PARTITION BY mac) AS reports
FROM (SELECT DISTINCT lower(mac) AS mac, seq, ts, ip, status, meta FROM agent_reports WHERE mac != '')
QUALIFY row_number() OVER (PARTITION BY mac ORDER BY ts DESC, seq DESC) = 1
