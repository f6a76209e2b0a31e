WITH missing_tokens AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                   '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']) AS token
),
-- Every receival with its UTC time, and null for a NaN weight.
timed AS (
    SELECT * EXCLUDE (t) REPLACE (if(isnan(net_weight), NULL, net_weight) AS net_weight),
           CASE WHEN t.day >= '0001' THEN try_cast(trim(t.day || ' ' || t.clock) AS TIMESTAMP) END
               - to_minutes(coalesce(try_cast(t.sign || t.hh AS INT) * 60 + try_cast(t.sign || t.mm AS INT), 0))
               AS arrival_utc,
           arrival_utc::DATE AS arrival_day,
           CASE WHEN arrival_utc IS NOT NULL THEN 'ok' WHEN lacks_time THEN 'missing' ELSE 'malformed' END
               AS time_status
    FROM (
        SELECT *, coalesce(date_arrival, '') IN (FROM missing_tokens) AS lacks_time,
               regexp_extract(date_arrival,
                   '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                       || '(?: ?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d)))?)?$',
                   ['day', 'clock', 'sign', 'hh', 'mm']) AS t
        FROM receivals
    )
),
deliveries AS (
    SELECT *, coalesce(net_weight, 0) AS kg FROM timed WHERE rm_id IS NOT NULL AND arrival_utc IS NOT NULL
),
inbound AS (SELECT * FROM deliveries WHERE isfinite(kg) AND kg > 0),
season AS (SELECT * FROM deliveries WHERE arrival_day >= '2014-01-01' AND arrival_day < '2014-05-31'),
season_totals AS (
    SELECT rm_id, count(*) AS n_deliveries, count(net_weight) AS n_weighed, sum(kg) AS total_weight,
           min(arrival_utc) AS first_arrival, max(arrival_utc) AS last_arrival
    FROM season GROUP BY rm_id
),
season_leaders AS (
    SELECT *, (row_number() OVER (ORDER BY -total_weight, rm_id))::INT AS weight_rank
    FROM season_totals QUALIFY weight_rank <= 5
),
season_curves AS (
    SELECT rm_id, arrival_day, weight_rank, sum(sum(kg)) OVER (PARTITION BY rm_id ORDER BY arrival_day) AS cumsum_weight
    FROM season JOIN season_leaders USING (rm_id) GROUP BY rm_id, arrival_day, weight_rank
),
month_starts AS (
    SELECT unnest(generate_series(DATE '2012-01-01', DATE '2015-01-01', INTERVAL 1 MONTH))::DATE AS origin
),
versions AS (
    SELECT * REPLACE (if(isnan(quantity), NULL, quantity) AS quantity, lower(trim(status, ' ')) AS status)
    FROM purchase_orders WHERE purchase_order_id IS NOT NULL AND item_no IS NOT NULL
),
order_lines AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY purchase_order_id, item_no ORDER BY modified_at DESC NULLS LAST,
        row_no DESC) = 1
),
lines_at_month_starts AS (
    SELECT * FROM month_starts JOIN versions ON modified_at < origin
    QUALIFY row_number() OVER (PARTITION BY origin, purchase_order_id, item_no ORDER BY modified_at DESC,
        row_no DESC) = 1
),
current_materials AS (
    SELECT * FROM materials QUALIFY row_number() OVER (PARTITION BY rm_id ORDER BY row_no DESC) = 1
),
weighings AS (
    SELECT ticket_no, transporter_name, vehicle_no, weighed_at, if(isnan(gross_weight), NULL, gross_weight) AS gross,
           if(isnan(tare_weight), NULL, tare_weight) AS tare,
           if(isnan(packaging_weight), NULL, packaging_weight) AS packaging,
           if(isnan(gross - tare - coalesce(packaging, 0)), NULL, gross - tare - coalesce(packaging, 0)) AS scale_weight
    FROM transportation
),
predictions AS (SELECT * REPLACE (if(isnan(predicted_weight), NULL, predicted_weight) AS predicted_weight)
    FROM submissions),
actuals AS (SELECT id, count(*) AS n_actuals, max(if(isnan(weight), NULL, weight)) AS weight FROM solution GROUP BY id),
-- Every submission against every solution id.
aligned AS (
    SELECT r.submission_name, r.id, n_actuals, weight,
           count(p.submission_name) AS n_predictions, max(predicted_weight) AS predicted_weight
    FROM (SELECT unnest((SELECT list(DISTINCT submission_name) FROM submissions)) AS submission_name, * FROM actuals) r
    LEFT JOIN predictions p ON p.submission_name = r.submission_name AND p.id IS NOT DISTINCT FROM r.id
    GROUP BY ALL
),
missing_previews AS (
    SELECT submission_name,
           array_to_string(list(coalesce(id::VARCHAR, 'null') ORDER BY id NULLS FIRST)[1:5], ', ')
               || if(count(*) > 5, '...', '') AS preview
    FROM aligned WHERE predicted_weight IS NULL GROUP BY submission_name
),
targets AS (SELECT id, weight FROM actuals WHERE id IS NOT NULL AND n_actuals = 1 AND isfinite(weight) AND weight >= 0),
votes AS (
    SELECT * FROM predictions
    QUALIFY count(*) OVER (PARTITION BY submission_name, id) = 1 AND isfinite(predicted_weight)
        AND predicted_weight >= 0
),
pairs AS (
    SELECT *, weight - predicted_weight AS d, greatest(0.2 * d, -0.8 * d) AS loss FROM votes JOIN targets USING (id)
),
-- Uploaded CSV files, each read by its own header.
uploaded_fields AS (
    SELECT *, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text
    FROM (
        SELECT * EXCLUDE (raw), unnest(raw) AS field, generate_subscripts(raw, 1) AS place
        FROM (
            SELECT *, row_no = min(row_no) OVER (PARTITION BY submission_name, file_name) AS is_header,
                   regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw
            FROM upload_lines
        )
    )
),
uploaded_files AS (
    SELECT submission_name, file_name,
           min(place) FILTER (text = 'ID') AS id_place,
           min(place) FILTER (text = 'predicted_weight') AS prediction_place,
           id_place IS NOT NULL AS has_id, prediction_place IS NOT NULL AS has_prediction
    FROM uploaded_fields WHERE is_header GROUP BY submission_name, file_name
),
uploaded_records AS (
    SELECT *, CASE WHEN regexp_full_match(id_text, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *')
               THEN try_cast(id_text AS DECIMAL(38, 18)) END AS id_number,
           NOT regexp_full_match(coalesce(prediction, '0'),
               ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *') AS is_non_numeric,
           lower(coalesce(prediction, '')) IN ('true', 'false') AS is_boolean
    FROM (
        SELECT submission_name, file_name, row_no,
               max(text) FILTER (place = id_place AND text NOT IN (FROM missing_tokens)) AS id_text,
               max(text) FILTER (place = prediction_place AND text NOT IN (FROM missing_tokens)) AS prediction
        FROM uploaded_fields JOIN uploaded_files USING (submission_name, file_name)
        WHERE NOT is_header AND csv_line <> '' GROUP BY submission_name, file_name, row_no
    )
),
-- The records of the gates' files, each read by its own header.
gate_records AS (
    WITH fields AS (
        SELECT row_no, file_name, unnest(raw) AS field, generate_subscripts(raw, 1) AS place
        FROM (SELECT *, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw FROM receival_lines)
    ),
    texts AS (SELECT *, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text FROM fields),
    headers AS (SELECT file_name, min(row_no) AS row_no FROM receival_lines GROUP BY file_name),
    places AS (
        SELECT file_name, text AS name, min(place) AS place FROM texts JOIN headers USING (file_name, row_no) GROUP BY ALL
    ),
    named AS (
        SELECT row_no, max(text) FILTER (name = 'rm_id') AS id_text, max(text) FILTER (name = 'date_arrival') AS time_text,
               max(text) FILTER (name = 'net_weight') AS weight_text, max(text) FILTER (name = 'ticket_no') AS ticket_text
        FROM texts JOIN places USING (file_name, place) WHERE text NOT IN (FROM missing_tokens) GROUP BY row_no
    ),
    records AS (
        SELECT *, regexp_extract(time_text,
                       '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                           || '(?: ?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d)))?)?$',
                       ['day', 'clock', 'sign', 'hh', 'mm']) AS t,
               CASE WHEN regexp_full_match(id_text, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *')
                   THEN try_cast(id_text AS DECIMAL(38, 18)) END AS id_number,
               CASE WHEN regexp_full_match(ticket_text, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *')
                   THEN try_cast(ticket_text AS DECIMAL(38, 18)) END AS ticket_number
        FROM receival_lines LEFT JOIN named USING (row_no)
        WHERE csv_line <> '' AND row_no NOT IN (SELECT row_no FROM headers)
    )
    SELECT row_no, file_name, CASE WHEN id_number % 1 = 0 THEN try_cast(id_number AS BIGINT) END AS rm_id,
           CASE WHEN t.day >= '0001' THEN try_cast(trim(t.day || ' ' || t.clock) AS TIMESTAMP) END
               - to_minutes(coalesce(try_cast(t.sign || t.hh AS INT) * 60 + try_cast(t.sign || t.mm AS INT), 0))
                   AS arrival_utc,
           CASE WHEN regexp_full_match(weight_text, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *')
               THEN try_cast(weight_text AS DOUBLE) END AS net_weight,
           CASE WHEN id_text IS NOT NULL AND rm_id IS NULL THEN 'bad_rm_id'
                WHEN time_text IS NOT NULL AND arrival_utc IS NULL THEN 'bad_date_arrival'
                WHEN weight_text IS NOT NULL AND net_weight IS NULL THEN 'bad_net_weight'
                ELSE 'ok' END AS status,
           CASE WHEN ticket_number % 1 = 0 THEN try_cast(ticket_number AS BIGINT) END AS ticket_no
    FROM records
),
feature_rows AS (
    WITH history AS (
        SELECT origin, rm_id,
               sum(if(origin - arrival_day BETWEEN 1 AND 30, kg, 0)) AS weight_30d,
               sum(if(origin - arrival_day BETWEEN 1 AND 90, kg, 0)) AS weight_90d,
               sum(if(origin - arrival_day BETWEEN 1 AND 365, kg, 0)) AS weight_365d,
               (min(origin - arrival_day) FILTER (arrival_day < origin))::INT AS days_idle,
               sum(if(arrival_day >= origin, kg, 0)) AS upcoming
        FROM month_starts JOIN deliveries ON arrival_day < origin + 150
        GROUP BY origin, rm_id HAVING days_idle IS NOT NULL
    ),
    ordered AS (
        SELECT origin, rm_id, sum(quantity) AS quantity FROM lines_at_month_starts
        WHERE isfinite(quantity) AND quantity > 0 AND status = 'open' AND delivery_date - origin BETWEEN 0 AND 149
        GROUP BY origin, rm_id
    )
    SELECT origin, rm_id, weight_30d, weight_90d, weight_365d, days_idle, coalesce(quantity, 0) AS ordered_weight,
           CASE WHEN origin + 149 <= DATE '2014-12-31' THEN upcoming END AS target_weight
    FROM history LEFT JOIN ordered USING (origin, rm_id)
)
