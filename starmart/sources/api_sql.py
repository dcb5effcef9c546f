"""The API and roster decoders restated as plain SQL, for checking them on DuckDB.

Views: ``api_responses``, ``roster_responses`` and ``fallback_crew``. DuckDB's
JSON functions name an integer BIGINT or UBIGINT, any other number DOUBLE and
a string VARCHAR.
"""

API_RESPONSE_FAILURES = """
SELECT * FROM (
  SELECT seq, endpoint, status,
         CASE WHEN status IS NULL THEN 'transport'
              WHEN status <> 200 THEN 'http_status'
              WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'ARRAY'
                THEN 'not_json_array' END AS reason
  FROM api_responses)
WHERE reason IS NOT NULL"""

API_OUTAGES = f"""
WITH requests AS (
  SELECT r.seq, r.endpoint, fetched_at, f.seq IS NOT NULL AS failed,
         count(*) FILTER (WHERE f.seq IS NULL) OVER (PARTITION BY r.endpoint ORDER BY fetched_at, r.seq) AS successes
  FROM api_responses r LEFT JOIN ({API_RESPONSE_FAILURES}) f ON f.seq = r.seq),
recoveries AS (SELECT endpoint, successes, fetched_at AS recovered_at FROM requests WHERE NOT failed)
SELECT r.endpoint, min_by(r.seq, (r.fetched_at, r.seq)) AS first_seq, min(fetched_at) AS started_at, count(*) AS failures, min(recovered_at) AS recovered_at
FROM requests r LEFT JOIN recoveries n ON n.endpoint = r.endpoint AND n.successes = r.successes + 1
WHERE failed GROUP BY r.endpoint, r.successes"""

API_ELEMENTS = """
WITH usable AS (
  SELECT seq, endpoint, body FROM api_responses
  WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'),
elements AS (
  SELECT seq, endpoint, CAST(i AS INTEGER) AS pos, json_extract(body, '$[' || i || ']') AS rec
  FROM usable, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)),
typed AS (
  SELECT *,
    coalesce(json_type(rec, '$.id') NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
    OR coalesce(json_type(rec, '$.userId') NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
    OR coalesce(json_type(rec, '$.email') NOT IN ('NULL', 'VARCHAR'), false)
    OR coalesce(json_type(rec, '$.username') NOT IN ('NULL', 'VARCHAR'), false)
    OR coalesce(json_type(rec, '$.address.city') NOT IN ('NULL', 'VARCHAR'), false)
    OR coalesce(json_type(rec, '$.title') NOT IN ('NULL', 'VARCHAR'), false)
    OR coalesce(json_type(rec, '$.category') NOT IN ('NULL', 'VARCHAR'), false)
    OR coalesce(json_type(rec, '$.date') NOT IN ('NULL', 'VARCHAR'), false)
    OR coalesce(json_type(rec, '$.price') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
    OR coalesce(json_type(rec, '$.products') NOT IN ('NULL', 'ARRAY'), false)
    OR coalesce(json_type(rec, '$.products') = 'ARRAY' AND EXISTS (
         SELECT 1 FROM range(CAST(json_array_length(rec, '$.products') AS BIGINT)) AS l(j)
         WHERE coalesce(json_type(rec, '$.products[' || j || '].productId') NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
            OR coalesce(json_type(rec, '$.products[' || j || '].quantity') NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)),
       false) AS rejected
  FROM elements)
"""

API_RECORD_REJECTS = API_ELEMENTS + "SELECT seq, pos, endpoint FROM typed WHERE rejected"

SCAN_API_USERS = API_ELEMENTS + """
SELECT seq, pos, CAST(json_extract(rec, '$.id') AS BIGINT) AS id, json_extract_string(rec, '$.email') AS email,
       json_extract_string(rec, '$.username') AS username, json_extract_string(rec, '$.address.city') AS city
FROM typed WHERE endpoint = '/users' AND NOT rejected"""

SCAN_API_PRODUCTS = API_ELEMENTS + """
SELECT seq, pos, CAST(json_extract(rec, '$.id') AS BIGINT) AS id, json_extract_string(rec, '$.title') AS title,
       json_extract_string(rec, '$.category') AS category,
       CAST(json_extract_string(rec, '$.price') AS DECIMAL(18, 6)) AS price
FROM typed WHERE endpoint = '/products' AND NOT rejected"""

SCAN_API_CARTS = API_ELEMENTS + """
SELECT seq, pos, CAST(json_extract(rec, '$.id') AS BIGINT) AS cart_id,
       CAST(json_extract(rec, '$.userId') AS BIGINT) AS user_id, json_extract_string(rec, '$.date') AS date,
       CASE WHEN json_type(rec, '$.products') = 'ARRAY' THEN
         CAST(json_extract(rec, '$.products') AS STRUCT("productId" BIGINT, "quantity" INTEGER)[]) END AS products
FROM typed WHERE endpoint = '/carts' AND NOT rejected"""

ROSTER_ENVELOPES = """
WITH parsed AS (
  SELECT seq, CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN body END AS b FROM roster_responses),
env AS (
  SELECT seq, TRY_CAST(json_extract_string(b, '$.number') AS INTEGER) AS number,
         CASE WHEN json_type(b, '$.people') = 'ARRAY' THEN json_extract(b, '$.people') END AS people
  FROM parsed),
flagged AS (
  SELECT *, number IS NULL OR people IS NULL AS used_fallback FROM env)
"""

ROSTER_WITH_FALLBACK = ROSTER_ENVELOPES + """
SELECT seq, used_fallback,
       CASE WHEN used_fallback THEN (SELECT CAST(count(*) AS INTEGER) FROM fallback_crew) ELSE number END AS number,
       CASE WHEN used_fallback THEN (SELECT CAST(count(*) AS INTEGER) FROM fallback_crew)
            ELSE CAST(json_array_length(people) AS INTEGER) END AS people_count
FROM flagged"""

ROSTER_MESSAGES = ROSTER_ENVELOPES + """
, people AS (
  SELECT f.seq, json_extract_string(f.people, '$[' || i || '].name') AS name,
         json_extract_string(f.people, '$[' || i || '].craft') AS craft
  FROM flagged f, range(CAST(json_array_length(f.people) AS BIGINT)) AS t(i) WHERE NOT f.used_fallback
  UNION ALL
  SELECT f.seq, c.name, c.craft FROM flagged f, fallback_crew c WHERE f.used_fallback)
SELECT seq, name, craft,
       coalesce(name, 'null') || ' is currently in space flying on the ' || coalesce(craft, 'null') || '! Hello! :)'
         AS message
FROM people"""
