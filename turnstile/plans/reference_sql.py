"""Shared pieces of the reference SQL (DuckDB dialect).

Each job's own statement is a constant named ``<JOB>_SQL`` beside the job in
its plan module; the statements are written from the definition of each
result, independently of the Spark code, and tests compare every job with its
statement. The tables are expected as views under their own names. The pieces
here (parsing a raw time, reading a Dutch count, the clean ticket table, the
clean post tables, ...) are common table expressions composed into them.
"""

from __future__ import annotations

# Accepted raw time styles: ISO with space or 'T', optional fraction, 'Z'/offset/none (UTC);
# and month-first M/d/yyyy H:mm read as UTC.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?$"
MONTH_FIRST_INSTANT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
MONTH_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def instant_sql(col: str) -> str:
    """Raw time text to a UTC TIMESTAMP, NULL when unreadable."""
    s = strip_sql(col)
    i, m = ISO_INSTANT, MONTH_FIRST_INSTANT
    iso = (f"regexp_extract({s}, '{i}', 1) || 'T' || regexp_extract({s}, '{i}', 2) || "
           f"CASE WHEN regexp_extract({s}, '{i}', 3) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract({s}, '{i}', 3) END")
    mf = (f"regexp_extract({s}, '{m}', 3) || '-' || lpad(regexp_extract({s}, '{m}', 1), 2, '0') || '-' || "
          f"lpad(regexp_extract({s}, '{m}', 2), 2, '0') || 'T' || lpad(regexp_extract({s}, '{m}', 4), 2, '0') || ':' || "
          f"regexp_extract({s}, '{m}', 5) || ':00+00:00'")
    return (f"(CASE WHEN regexp_matches({s}, '{i}') THEN try_cast({iso} AS TIMESTAMPTZ) "
            f"WHEN regexp_matches({s}, '{m}') THEN try_cast({mf} AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC'")


def date_text_sql(col: str) -> str:
    """Trimmed yyyy-MM-dd or M/d/yyyy text to a DATE, NULL when unreadable."""
    s = strip_sql(col)
    m = MONTH_FIRST_DATE
    mf = (f"regexp_extract({s}, '{m}', 3) || '-' || lpad(regexp_extract({s}, '{m}', 1), 2, '0') || '-' || "
          f"lpad(regexp_extract({s}, '{m}', 2), 2, '0')")
    return (f"(CASE WHEN regexp_matches({s}, '{ISO_DATE}') THEN try_cast({s} AS DATE) "
            f"WHEN regexp_matches({s}, '{m}') THEN try_cast({mf} AS DATE) END)")


def local_date_sql(ts: str, tz: str) -> str:
    return f"CAST(timezone({tz}, ({ts}) AT TIME ZONE 'UTC') AS DATE)"


def count_sql(col: str) -> str:
    """Dutch-formatted count: drop spaces, NBSP and '.', ',' to '.', keep digits '.' '-'; else 0."""
    q = (f"regexp_replace(replace(regexp_replace(coalesce({col}, ''), '[ ' || chr(160) || '.]', '', 'g'), ',', '.'), "
         f"'[^0-9.\\-]', '', 'g')")
    return f"(CASE WHEN regexp_matches({q}, '^-?(\\d+\\.?\\d*|\\.\\d+)$') THEN CAST({q} AS DOUBLE) ELSE 0.0 END)"


def ticket_type_sql(col: str) -> str:
    n = f"lower({col})"
    return (f"(CASE WHEN contains({n}, 'ambassador') THEN 'Ambassador' "
            f"WHEN contains({n}, 'camping') THEN 'Camping' "
            f"WHEN contains({n}, 'early bird') OR contains({n}, 'earlybird') THEN 'Early Bird' "
            f"WHEN contains({n}, 'thursday') OR contains({n}, 'friday') OR contains({n}, 'saturday') "
            f"OR contains({n}, 'sunday') OR contains({n}, 'single day') THEN 'Single Day' "
            f"WHEN contains({n}, '3-day') OR contains({n}, '3 day') OR contains({n}, 'combi') "
            f"OR contains({n}, 'weekend') OR contains({n}, 'pass') THEN 'Full Weekend' ELSE 'Other' END)")


CHOSEN_TXNS = f"""
chosen AS (
  SELECT * EXCLUDE (rn), {instant_sql('created')} AS created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, source_file NULLS FIRST,
      created NULLS FIRST, quantity NULLS FIRST, product_name NULLS FIRST, order_ref NULLS FIRST) AS rn
    FROM ticket_txns) WHERE rn = 1
)"""

CLEAN_TXNS = CHOSEN_TXNS + f""",
zones AS (SELECT series_id, min(timezone) AS tz FROM event_editions GROUP BY series_id),
clean AS (
  SELECT c.txn_id, c.series_id, c.festival_year, c.created_at,
         {local_date_sql('c.created_at', "coalesce(z.tz, 'Europe/Amsterdam')")} AS sale_date,
         {count_sql('c.quantity')} AS ticket_count, {ticket_type_sql('c.product_name')} AS ticket_type,
         c.product_name, c.source_file, c.ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM chosen c LEFT JOIN zones z USING (series_id)
  WHERE c.created_at IS NOT NULL
)"""

DAILY = CLEAN_TXNS + """,
daily AS (SELECT series_id, festival_year, sale_date, sum(ticket_count) AS tickets_sold
          FROM clean GROUP BY ALL)"""

PIVOT = CLEAN_TXNS + """,
ticket_pivot AS (
  SELECT series_id, festival_year, sale_date, sum(ticket_count) AS tickets_sold,
    sum(CASE WHEN ticket_type = 'Early Bird' THEN ticket_count ELSE 0 END) AS early_bird,
    sum(CASE WHEN ticket_type = 'Single Day' THEN ticket_count ELSE 0 END) AS single_day,
    sum(CASE WHEN ticket_type = 'Full Weekend' THEN ticket_count ELSE 0 END) AS full_weekend,
    sum(CASE WHEN ticket_type = 'Ambassador' THEN ticket_count ELSE 0 END) AS ambassador,
    sum(CASE WHEN ticket_type = 'Camping' THEN ticket_count ELSE 0 END) AS camping,
    sum(CASE WHEN ticket_type = 'Other' THEN ticket_count ELSE 0 END) AS other
  FROM clean GROUP BY ALL)"""

EDITIONS = """
editions AS (SELECT DISTINCT ON (series_id, festival_year) * FROM event_editions)"""

PADDED = PIVOT + "," + EDITIONS + """,
kept AS (SELECT p.*, e.festival_date FROM ticket_pivot p JOIN editions e USING (series_id, festival_year)
         WHERE p.sale_date <= e.festival_date),
bounds AS (SELECT series_id, festival_year, festival_date, min(sale_date) AS lo FROM kept GROUP BY ALL),
spine AS (SELECT series_id, festival_year, festival_date,
                 CAST(unnest(generate_series(lo, festival_date, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM bounds),
padded AS (
  SELECT s.series_id, s.festival_year, s.sale_date,
    coalesce(k.tickets_sold, 0.0) AS tickets_sold, coalesce(k.early_bird, 0.0) AS early_bird,
    coalesce(k.single_day, 0.0) AS single_day, coalesce(k.full_weekend, 0.0) AS full_weekend,
    coalesce(k.ambassador, 0.0) AS ambassador, coalesce(k.camping, 0.0) AS camping, coalesce(k.other, 0.0) AS other,
    CAST(s.festival_date - s.sale_date AS INTEGER) AS days_to_event,
    CAST(s.sale_date = s.festival_date AS INTEGER) AS is_event_day
  FROM spine s LEFT JOIN kept k USING (series_id, festival_year, sale_date))"""


def lag0(col: str, k: int) -> str:
    return (f"coalesce(CAST(lag({col}, {k}) OVER (PARTITION BY series_id, festival_year ORDER BY sale_date) AS DOUBLE), 0.0)")


def roll0(col: str, n: int) -> str:
    return (f"coalesce(CAST(sum({col}) OVER (PARTITION BY series_id, festival_year ORDER BY sale_date "
            f"ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS DOUBLE), 0.0)")


def cum0(col: str) -> str:
    return (f"coalesce(sum({col}) OVER (PARTITION BY series_id, festival_year ORDER BY sale_date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)")


SALES_HISTORY = PADDED + f""",
history AS (SELECT series_id, festival_year, sale_date,
  {lag0('tickets_sold', 1)} AS sales_lag_1, {lag0('tickets_sold', 7)} AS sales_lag_7,
  {lag0('tickets_sold', 14)} AS sales_lag_14, {roll0('tickets_sold', 3)} AS sales_roll_3_prior,
  {roll0('tickets_sold', 7)} AS sales_roll_7_prior, {roll0('tickets_sold', 14)} AS sales_roll_14_prior,
  {roll0('tickets_sold', 30)} AS sales_roll_30_prior, {cum0('tickets_sold')} AS cumulative_sales_prior
  FROM padded)"""


TICKET_TYPE_NAMES = ["early_bird", "single_day", "full_weekend", "ambassador", "camping", "other"]


HISTORY_COLUMNS = ["sales_lag_1", "sales_lag_7", "sales_lag_14", "sales_roll_3_prior", "sales_roll_7_prior",
              "sales_roll_14_prior", "sales_roll_30_prior", "cumulative_sales_prior"]


# ------------------------------------------------------------ daily sales files

COMBINED = f"""
files AS (SELECT source_ticket_file, try_cast(regexp_extract(source_ticket_file, '(\\d{{4}})\\.csv$', 1) AS INTEGER) AS expected_year
          FROM (SELECT DISTINCT source_ticket_file FROM daily_sales_exports)),
rejected AS (SELECT DISTINCT x.source_ticket_file FROM daily_sales_exports x JOIN files f USING (source_ticket_file)
             WHERE x.festival_year IS NOT NULL AND x.festival_year <> f.expected_year),
combined AS (
  SELECT x.series_id, x.source_ticket_file, x.row_no, {date_text_sql('x.sale_date')} AS sale_date,
         f.expected_year AS festival_year, x.days_to_event, coalesce(x.tickets_sold, 0.0) AS tickets_sold,
         coalesce(x.is_event_day, 0) AS is_event_day, CAST(year({date_text_sql('x.sale_date')}) AS INTEGER) AS actual_calendar_year
  FROM daily_sales_exports x JOIN files f USING (source_ticket_file)
  WHERE x.source_ticket_file NOT IN (SELECT source_ticket_file FROM rejected) AND {date_text_sql('x.sale_date')} IS NOT NULL)"""

CALENDAR = COMBINED + "," + EDITIONS + """,
kept AS (SELECT * FROM combined QUALIFY row_number() OVER (PARTITION BY series_id, festival_year, sale_date
                                                            ORDER BY row_no, source_ticket_file) = 1),
bounds AS (SELECT series_id, festival_year, min(sale_date) AS lo, max(sale_date) AS hi,
                  arg_min(source_ticket_file, sale_date) AS first_file FROM kept GROUP BY ALL),
spine AS (SELECT series_id, festival_year, first_file,
                 CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM bounds),
cal AS (
  SELECT s.series_id, s.festival_year, s.sale_date, coalesce(k.tickets_sold, 0.0) AS tickets_sold,
         coalesce(k.source_ticket_file, s.first_file) AS source_ticket_file,
         CAST(k.row_no IS NOT NULL AS INTEGER) AS was_original_ticket_row,
         CAST(k.row_no IS NULL AS INTEGER) AS is_added_calendar_day,
         CAST(year(s.sale_date) AS INTEGER) AS actual_calendar_year,
         CAST(s.festival_year = 2022 AS INTEGER) AS covid_cycle_flag,
         CASE WHEN e.festival_date IS NOT NULL THEN greatest(CAST(e.festival_date - s.sale_date AS INTEGER), 0) END AS days_to_event,
         CAST(coalesce(list_contains(e.event_days, s.sale_date), false) AS INTEGER) AS is_event_day
  FROM spine s LEFT JOIN kept k USING (series_id, festival_year, sale_date)
  LEFT JOIN editions e USING (series_id, festival_year))"""


# ------------------------------------------------------------------- social

IG_METRIC_NAMES = ["views", "reach", "likes", "shares", "comments", "saves", "follows"]

IG_CLEAN = f"""
ig AS (SELECT *, {instant_sql('publish_time')} AS pt FROM ig_posts),
ig_hist AS (SELECT * FROM ig WHERE source_file = 'instagram_history.csv'),
ig_new AS (SELECT * FROM ig WHERE source_file <> 'instagram_history.csv' AND year(pt) >= 2025
           QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY export_row, source_file) = 1),
ig_merged AS (SELECT * FROM (SELECT * FROM ig_hist UNION ALL SELECT * FROM ig_new)
              QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY export_row, source_file, post_id) = 1),
ig_clean AS (
  SELECT coalesce(post_id, '') AS post_id, series_id, coalesce(account_username, '') AS account_username,
         coalesce(account_name, '') AS account_name, coalesce(caption, '') AS caption,
         coalesce(duration_sec, 0.0) AS duration_sec, pt AS publish_time,
         {local_date_sql('pt', "'Europe/Amsterdam'")} AS post_date, coalesce(permalink, '') AS permalink,
         coalesce(post_type, '') AS post_type,
         {", ".join(f"coalesce({m}, 0.0) AS {m}" for m in IG_METRIC_NAMES)}, source_file, export_row
  FROM ig_merged)"""

FB_METRIC_NAMES = [
    "duration_sec", "total_engagement", "reactions", "comments", "shares", "total_clicks", "link_clicks",
    "other_clicks", "video_clicks", "photo_clicks", "organic_reach", "promoted_reach", "total_reach",
    "video_views_3s", "video_views_1min", "organic_video_views_3s", "promoted_video_views_3s", "seconds_watched",
    "avg_seconds_viewed", "ad_impressions", "total_views", "organic_views", "promoted_views", "unique_impressions",
    "estimated_earnings_usd", "advertising_cpm_usd", "negative_feedback", "unique_negative_feedback"]
FB_NEW_ONLY = ["total_views", "organic_views", "promoted_views", "unique_impressions", "estimated_earnings_usd",
               "advertising_cpm_usd", "negative_feedback", "unique_negative_feedback", "caption_type",
               "sponsored_content_status"]
FB_ZERO_MID = ["organic_reach", "promoted_reach", "video_views_3s", "video_views_1min", "organic_video_views_3s",
               "promoted_video_views_3s"]
FB_TEXT_NAMES = ["page_id", "page_name", "caption", "description", "permalink", "is_shared_post", "is_crossposted",
                 "caption_type", "sponsored_content_status"]
_NEW_ERA = "export_era IN ('sep2024', 'sep2025')"
_MID_ERA = "export_era IN ('2020', '2021', '2022', '2023', '2024')"


def _fb_value(c: str) -> str:
    numeric = c in FB_METRIC_NAMES
    filled = f"coalesce({c}, {'0.0' if numeric else chr(39) * 2})"
    if c == "total_reach":
        filled = f"CASE WHEN export_era = '2019' THEN coalesce(organic_reach, 0.0) + coalesce(promoted_reach, 0.0) ELSE {filled} END"
    if c in FB_ZERO_MID:
        filled = f"CASE WHEN {_MID_ERA} THEN 0.0 ELSE {filled} END"
    if c in FB_NEW_ONLY:
        filled = f"CASE WHEN {_NEW_ERA} THEN {filled} END"
    if c in ("is_crossposted", "ad_impressions"):
        filled = f"CASE WHEN export_era <> '2019' THEN {filled} END"
    return f"{filled} AS {c}"


FB_LABEL = """CASE WHEN contains(lower(trim(post_type)), 'reel') AND export_era = 'sep2025' THEN 'FB-reel'
  WHEN contains(lower(trim(post_type)), 'foto') OR contains(lower(trim(post_type)), 'photo') THEN 'FB-photo'
  WHEN contains(lower(trim(post_type)), 'video') THEN 'FB-video'
  WHEN contains(lower(trim(post_type)), 'link') THEN 'FB-link'
  WHEN contains(lower(trim(post_type)), 'tekst') OR contains(lower(trim(post_type)), 'text') THEN 'FB-text'
  ELSE 'FB-other' END""".replace("trim(post_type)", strip_sql("post_type"))

FB_CLEAN = f"""
fb_conf AS (
  SELECT post_id, series_id, export_era, source_file, export_row,
         {", ".join(_fb_value(c) for c in ["page_id", "page_name", "caption", "description", "permalink"])},
         {FB_LABEL} AS post_type, {_fb_value('is_shared_post')}, {_fb_value('is_crossposted')},
         {instant_sql('publish_time')} AS publish_time, CAST({instant_sql('publish_time')} AS DATE) AS post_date,
         {_fb_value('caption_type')}, {_fb_value('sponsored_content_status')},
         {", ".join(_fb_value(m) for m in FB_METRIC_NAMES)},
         CASE export_era WHEN '2019' THEN 0 WHEN '2020' THEN 1 WHEN '2021' THEN 2 WHEN '2022' THEN 3 WHEN '2023' THEN 4
           WHEN '2024' THEN 5 WHEN 'sep2024' THEN 6 WHEN 'sep2025' THEN 7 ELSE 8 END AS era_rank
  FROM fb_posts),
fb_clean AS (
  SELECT * EXCLUDE (era_rank), CAST(promoted_reach > 0 AS INTEGER) AS has_promoted_reach,
         CASE WHEN {_NEW_ERA} THEN CAST(promoted_views > 0 AS INTEGER) END AS has_promoted_views
  FROM fb_conf QUALIFY row_number() OVER (PARTITION BY permalink ORDER BY era_rank, export_row, source_file, post_id) = 1)"""

IG_TYPES = [("IG-reel", "reel"), ("Instagram-afbeelding", "image"), ("Instagram-carrousel", "carousel"), ("IG-video", "video")]
IG_AVG = ["views", "reach", "likes", "comments", "shares", "saves"]
IG_DAILY = IG_CLEAN + f""",
ig_daily AS (
  SELECT series_id, post_day, ig_posts_count, {", ".join(f"ig_{m}_sum" for m in IG_METRIC_NAMES)},
         {", ".join(f"CASE WHEN ig_posts_count > 0 THEN ig_{m}_sum / ig_posts_count ELSE 0.0 END AS ig_avg_{m}_per_post" for m in IG_AVG)},
         {", ".join(f"ig_{n}_posts_count" for _, n in IG_TYPES)}, ig_other_posts_count, 1 AS ig_has_post
  FROM (SELECT series_id, CAST(publish_time AS DATE) AS post_day, count(*) AS ig_posts_count,
               {", ".join(f"sum({m}) AS ig_{m}_sum" for m in IG_METRIC_NAMES)},
               {", ".join(f"count(*) FILTER (WHERE {strip_sql('post_type')} = '{lab}') AS ig_{n}_posts_count" for lab, n in IG_TYPES)},
               count(*) FILTER (WHERE {strip_sql('post_type')} NOT IN ({", ".join(f"'{lab}'" for lab, _ in IG_TYPES)})) AS ig_other_posts_count
        FROM ig_clean WHERE publish_time IS NOT NULL GROUP BY ALL))"""

FB_SUMS = ["total_engagement", "reactions", "comments", "shares", "total_clicks", "link_clicks", "other_clicks",
           "video_clicks", "photo_clicks", "organic_reach", "promoted_reach", "total_reach", "video_views_3s",
           "video_views_1min", "organic_video_views_3s", "promoted_video_views_3s", "seconds_watched", "duration_sec"]
FB_AVGS = [("engagement", "total_engagement"), ("reactions", "reactions"), ("comments", "comments"), ("shares", "shares"),
           ("clicks", "total_clicks"), ("reach", "total_reach"), ("seconds_watched", "seconds_watched")]
FB_CORE = FB_CLEAN + f""",
fb_core AS (
  SELECT series_id, post_day, fb_posts_count, {", ".join(f"fb_{m}_sum" for m in FB_SUMS)}, fb_duration_sec_mean,
         fb_shared_posts_count, fb_promoted_reach_posts_count,
         {", ".join(f"CASE WHEN fb_posts_count > 0 THEN fb_{s}_sum / fb_posts_count ELSE 0.0 END AS fb_avg_{n}_per_post" for n, s in FB_AVGS)},
         1 AS fb_has_post
  FROM (SELECT series_id, post_date AS post_day,
               count(*) FILTER (WHERE permalink IS NOT NULL AND permalink <> '') AS fb_posts_count,
               {", ".join(f"coalesce(sum({m}), 0.0) AS fb_{m}_sum" for m in FB_SUMS)},
               avg(coalesce(duration_sec, 0.0)) AS fb_duration_sec_mean,
               count(*) FILTER (WHERE lower({strip_sql('is_shared_post')}) = 'yes') AS fb_shared_posts_count,
               CAST(coalesce(sum(has_promoted_reach), 0) AS BIGINT) AS fb_promoted_reach_posts_count
        FROM fb_clean WHERE publish_time IS NOT NULL GROUP BY ALL))"""


FB_LABELS = ["photo", "video", "link", "text", "reel", "other"]

CROSSPOSTED_FLAG = f"CASE WHEN lower({strip_sql('is_crossposted')}) = 'yes' THEN 1 WHEN lower({strip_sql('is_crossposted')}) = 'no' THEN 0 END"

COUNT_TOTAL_VIEWS = "count(total_views)"
COUNT_NEGATIVE_FEEDBACK = "count(negative_feedback)"


def multilabel_counts_sql(table: str, platform: str) -> str:
    t = "lower(post_type)"
    fb = platform == "facebook"
    link = f"count(*) FILTER (WHERE contains({t}, 'link'))" if fb else "CAST(NULL AS BIGINT)"
    text = f"count(*) FILTER (WHERE contains({t}, 'status') OR contains({t}, 'text'))" if fb else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{platform}' AS platform, series_id, post_day, posts, reel_posts, image_posts, carousel_posts, video_posts,
       link_posts, text_posts,
       greatest(posts - (reel_posts + image_posts + carousel_posts + video_posts + coalesce(link_posts, 0) + coalesce(text_posts, 0)), 0) AS other_posts
FROM (SELECT series_id, {local_date_sql('publish_time', "'Europe/Amsterdam'")} AS post_day, count(*) AS posts,
        count(*) FILTER (WHERE contains({t}, 'reel')) AS reel_posts,
        count(*) FILTER (WHERE contains({t}, 'foto') OR contains({t}, 'photo') OR contains({t}, 'image') OR contains({t}, 'afbeeld')) AS image_posts,
        count(*) FILTER (WHERE contains({t}, 'carousel') OR contains({t}, 'carrousel')) AS carousel_posts,
        count(*) FILTER (WHERE contains({t}, 'video') AND NOT contains({t}, 'reel')) AS video_posts,
        {link} AS link_posts, {text} AS text_posts
      FROM {table} WHERE publish_time IS NOT NULL GROUP BY ALL)"""


def unparseable_sql(table: str, value: str, file_col: str, parsed: str) -> str:
    return (f"SELECT '{table}' AS table_name, {file_col} AS file, count(*) AS rows, "
            f"count(*) FILTER (WHERE {value} IS NULL) AS null_values, "
            f"count(*) FILTER (WHERE {value} IS NOT NULL AND {parsed} IS NULL) AS unparseable_values "
            f"FROM {table} GROUP BY {file_col}")


def duplicates_sql(table: str, keys: str, label: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{label}' AS key_columns, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys, "
            f"CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS keys_repeated "
            f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {keys})")


# ------------------------------------------------------------------- lineup


GENRE_NORM = ("regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(raw_genre, '^\\s+|\\s+$', '', 'g')), "
               "'r&b|r & b|rhythm and blues', 'rnb', 'g'), '[-_/]', ' ', 'g'), '[^a-z0-9\\s]', '', 'g'), '\\s+', ' ', 'g')")

FLAT = """
items AS (SELECT series_id, festival_year, page_no,
                 regexp_extract(split_part(playlist_url, '?', 1), '[^/]*$', 0) AS playlist_id,
                 unnest(items) AS item, unnest(range(len(items))) AS item_pos FROM playlist_pages),
arts AS (SELECT series_id, festival_year, playlist_id, page_no, item_pos, unnest(item.track.artists) AS artist,
                unnest(range(len(item.track.artists))) AS artist_pos
         FROM items WHERE item.track IS NOT NULL AND item.track.artists IS NOT NULL),
flat AS (SELECT series_id, festival_year, playlist_id, artist.id AS artist_id,
                arg_min(artist.name, (page_no, item_pos, artist_pos)) FILTER (WHERE artist.name IS NOT NULL) AS playlist_name
         FROM arts WHERE artist IS NOT NULL AND artist.id IS NOT NULL GROUP BY ALL)"""

ENRICHED = FLAT + f""",
latest AS (SELECT * FROM artist_profiles QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, name, popularity) = 1),
chan AS (SELECT lower({strip_sql('artist_name')}) AS k, subscriber_count, view_count FROM artist_channels
         QUALIFY row_number() OVER (PARTITION BY lower({strip_sql('artist_name')}) ORDER BY result_rank, channel_id) = 1),
enriched AS (
  SELECT f.series_id, f.festival_year, f.artist_id,
         CASE WHEN coalesce(l.name, '') <> '' THEN l.name ELSE f.playlist_name END AS name,
         l.popularity AS score, l.followers.total AS followers, coalesce(array_to_string(l.genres, ', '), '') AS genre,
         CASE WHEN regexp_matches(c.subscriber_count, '^[0-9]+$') THEN try_cast(c.subscriber_count AS BIGINT) END AS youtube_subscribers,
         CASE WHEN regexp_matches(c.view_count, '^[0-9]+$') THEN try_cast(c.view_count AS BIGINT) END AS youtube_views
  FROM flat f JOIN latest l USING (artist_id) LEFT JOIN chan c ON c.k = lower({strip_sql('f.playlist_name')}))"""


# ----------------------------------------------------------------- captions

WORD = "[\\p{L}\\p{N}_]"
CAPTIONS = IG_CLEAN + f""",
cleaned AS (SELECT post_id, series_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(caption), '(http|www)\\S*', '', 'g'),
    '@{WORD}+', '', 'g'), '#{WORD}+', '', 'g'), '[^\\p{{L}}\\p{{N}}_\\s]', '', 'g') AS word_text,
  regexp_replace(regexp_replace(lower(caption), '#{WORD}+', '', 'g'), '[^a-z\\s]', '', 'g') AS phrase_text
  FROM ig_clean)"""

TERMS = CAPTIONS + f""",
sw AS (SELECT list(word) AS words FROM stop_words),
tok AS (SELECT post_id, series_id,
          list_filter(regexp_extract_all(word_text, '{WORD}{{2,}}'), lambda t: NOT list_contains(words, t)) AS w,
          list_filter(regexp_extract_all(phrase_text, '{WORD}{{2,}}'), lambda t: NOT list_contains(words, t)) AS p
        FROM cleaned, sw),
raw_terms AS (
  SELECT DISTINCT 'word' AS kind, series_id, post_id, unnest(w) AS term FROM tok
  UNION
  SELECT DISTINCT 'phrase', series_id, post_id, unnest(list_transform(range(1, len(p)), lambda i: p[i] || ' ' || p[i + 1])) FROM tok
  UNION
  SELECT DISTINCT 'phrase', series_id, post_id, unnest(list_transform(range(1, len(p) - 1), lambda i: p[i] || ' ' || p[i + 1] || ' ' || p[i + 2])) FROM tok),
terms AS (SELECT kind, series_id, post_id, term FROM raw_terms
          WHERE (series_id, kind, term) IN (SELECT series_id, kind, term FROM raw_terms GROUP BY ALL HAVING count(DISTINCT post_id) >= 5))"""

WORD_LIFT = TERMS + """,
ser AS (SELECT series_id, count(*) AS n, sum(likes) AS total FROM ig_clean GROUP BY series_id),
wl AS (SELECT t.series_id, t.term AS word, sum(p.likes) / count(*) AS avg_likes_with,
              CASE WHEN s.n > count(*) THEN (s.total - sum(p.likes)) / (s.n - count(*)) END AS avg_likes_without,
              count(*) AS count
       FROM terms t JOIN ig_clean p USING (series_id, post_id) JOIN ser s USING (series_id)
       WHERE t.kind = 'word' GROUP BY t.series_id, t.term, s.n, s.total),
word_lift AS (SELECT *, CASE WHEN avg_likes_without > 0 THEN (avg_likes_with - avg_likes_without) / avg_likes_without ELSE 0.0 END AS lift FROM wl)"""

LIFTS = CAPTIONS + "," + CLEAN_TXNS.lstrip() + """,
utc_daily AS (SELECT series_id, CAST(created_at AS DATE) AS day, sum(ticket_count) AS sales FROM clean GROUP BY ALL),
lifts AS (
  SELECT p.post_id, p.series_id, p.post_date,
         (SELECT avg(d.sales) FROM utc_daily d WHERE d.series_id = p.series_id AND d.day BETWEEN p.post_date AND p.post_date + 2) AS after_mean,
         (SELECT avg(d.sales) FROM utc_daily d WHERE d.series_id = p.series_id AND d.day BETWEEN p.post_date - 14 AND p.post_date - 1) AS before_mean
  FROM ig_clean p WHERE p.post_date IS NOT NULL),
post_lifts AS (SELECT *, CASE WHEN before_mean <> 0 THEN after_mean / before_mean END AS sales_lift FROM lifts)"""

PHRASES = LIFTS + "," + TERMS[TERMS.index("sw AS"):] + """,
phrase_lift AS (
  SELECT t.series_id, t.term AS phrase, avg(l.sales_lift) AS avg_sales_lift, count(DISTINCT t.post_id) AS occurrence_count
  FROM terms t LEFT JOIN post_lifts l USING (series_id, post_id) WHERE t.kind = 'phrase'
  GROUP BY ALL HAVING count(l.sales_lift) > 0),
dictionary AS (SELECT series_id, lower(phrase) AS phrase, max(least(avg_sales_lift, 3.0)) AS lift FROM phrase_lift
               WHERE avg_sales_lift > 1.0 AND avg_sales_lift < 10.0 GROUP BY ALL),
scores AS (
  SELECT p.post_id, p.series_id, p.post_date, p.publish_time, p.caption,
         coalesce((SELECT max(d.lift) FROM dictionary d WHERE d.series_id = p.series_id
                   AND regexp_matches(lower(p.caption), '(^|[^\\p{L}\\p{N}_])' || d.phrase || '([^\\p{L}\\p{N}_]|$)')), 1.0)
           AS copywriting_impact_score
  FROM ig_clean p)"""


COPY_DAYS = PHRASES + "," + CALENDAR[CALENDAR.index("files AS"):] + """,
copy_days AS (
  SELECT c.series_id, c.festival_year, c.sale_date,
         round_even(coalesce((SELECT max(s.copywriting_impact_score) FROM scores s
                               WHERE s.series_id = c.series_id AND s.post_date = c.sale_date), 1.0), 6) AS copywriting_impact_score
  FROM cal c)"""

# ---------------------------------------------------------------- marketing

FB_FEATURES = FB_CORE + f""",
fb_types AS (SELECT series_id, post_date AS post_day,
               {", ".join(f"count(*) FILTER (WHERE post_type = 'FB-{t}') AS fb_{t}_posts_count" for t in FB_LABELS)}
             FROM fb_clean WHERE publish_time IS NOT NULL AND permalink <> '' GROUP BY ALL),
fb_cat AS (
  SELECT series_id, post_date AS post_day, CAST(coalesce(sum({CROSSPOSTED_FLAG}), 0) AS BIGINT) AS fb_crossposted_posts_count,
       count({CROSSPOSTED_FLAG}) AS fb_crossposted_data_available_posts_count,
       CAST(count({CROSSPOSTED_FLAG}) > 0 AS INTEGER) AS fb_crossposted_data_available,
       avg(avg_seconds_viewed) AS fb_avg_seconds_viewed_mean, count(DISTINCT source_file) AS fb_source_files_count
  FROM fb_clean WHERE publish_time IS NOT NULL GROUP BY ALL),
fb_meta AS (SELECT series_id, post_date AS post_day,
       {", ".join(f"CASE WHEN {COUNT_TOTAL_VIEWS} > 0 THEN coalesce(sum({c}), 0.0) END AS fb_{c}_sum" for c in ["total_views", "organic_views", "promoted_views", "unique_impressions"])},
       {", ".join(f"CASE WHEN {COUNT_NEGATIVE_FEEDBACK} > 0 THEN coalesce(sum({c}), 0.0) END AS fb_{c}_sum" for c in ["negative_feedback", "unique_negative_feedback"])},
       CASE WHEN {COUNT_NEGATIVE_FEEDBACK} > 0 THEN CAST(coalesce(sum(has_promoted_views), 0) AS DOUBLE) END AS fb_has_promoted_views_posts_count,
       {COUNT_TOTAL_VIEWS} AS fb_total_views_data_available_posts, {COUNT_NEGATIVE_FEEDBACK} AS fb_negative_feedback_data_available_posts,
       CAST({COUNT_TOTAL_VIEWS} > 0 AS INTEGER) AS fb_views_data_available, CAST({COUNT_NEGATIVE_FEEDBACK} > 0 AS INTEGER) AS fb_negative_feedback_data_available
  FROM fb_clean WHERE publish_time IS NOT NULL GROUP BY ALL),
fb_features AS (
  SELECT c.*, {", ".join(f"coalesce(t.fb_{x}_posts_count, 0) AS fb_{x}_posts_count" for x in FB_LABELS)},
         g.* EXCLUDE (series_id, post_day), m.* EXCLUDE (series_id, post_day)
  FROM fb_core c LEFT JOIN fb_types t USING (series_id, post_day) JOIN fb_cat g USING (series_id, post_day)
  JOIN fb_meta m USING (series_id, post_day))"""


UNIFIED = CALENDAR + "," + IG_DAILY[IG_DAILY.index("ig AS"):] + "," + FB_FEATURES[FB_FEATURES.index("fb_conf AS"):] + """,
merged AS (
  SELECT c.series_id, c.festival_year, c.sale_date,
    coalesce(i.ig_posts_count, 0) AS ig_posts_count, coalesce(i.ig_views_sum, 0.0) AS ig_views_sum,
    coalesce(i.ig_reach_sum, 0.0) AS ig_reach_sum, coalesce(i.ig_likes_sum, 0.0) AS ig_likes_sum,
    coalesce(i.ig_shares_sum, 0.0) AS ig_shares_sum, coalesce(i.ig_comments_sum, 0.0) AS ig_comments_sum,
    coalesce(i.ig_saves_sum, 0.0) AS ig_saves_sum, coalesce(i.ig_has_post, 0) AS ig_has_post,
    coalesce(f.fb_posts_count, 0) AS fb_posts_count, coalesce(f.fb_total_reach_sum, 0.0) AS fb_total_reach_sum,
    coalesce(f.fb_total_engagement_sum, 0.0) AS fb_total_engagement_sum, coalesce(f.fb_video_views_3s_sum, 0.0) AS fb_video_views_3s_sum,
    coalesce(f.fb_comments_sum, 0.0) AS fb_comments_sum, coalesce(f.fb_shares_sum, 0.0) AS fb_shares_sum,
    coalesce(f.fb_total_clicks_sum, 0.0) AS fb_total_clicks_sum, coalesce(f.fb_link_clicks_sum, 0.0) AS fb_link_clicks_sum,
    coalesce(f.fb_has_post, 0) AS fb_has_post, f.fb_total_views_sum
  FROM cal c LEFT JOIN ig_daily i ON i.series_id = c.series_id AND i.post_day = c.sale_date
  LEFT JOIN fb_features f ON f.series_id = c.series_id AND f.post_day = c.sale_date),
u AS (
  SELECT series_id, festival_year, sale_date, ig_has_post, fb_has_post,
    ig_likes_sum + ig_comments_sum + ig_shares_sum + ig_saves_sum AS ig_total_engagement_sum,
    CAST(ig_posts_count + fb_posts_count AS DOUBLE) AS marketing_total_posts,
    ig_reach_sum + fb_total_reach_sum AS marketing_total_reach,
    ig_likes_sum + ig_comments_sum + ig_shares_sum + ig_saves_sum + fb_total_engagement_sum AS marketing_total_engagement,
    ig_views_sum + fb_video_views_3s_sum AS marketing_total_views_core,
    ig_comments_sum + fb_comments_sum AS marketing_total_comments, ig_shares_sum + fb_shares_sum AS marketing_total_shares,
    fb_total_clicks_sum AS marketing_total_clicks_known, fb_link_clicks_sum AS marketing_link_clicks_known,
    CAST(ig_posts_count + fb_posts_count > 0 AS INTEGER) AS marketing_activity_day,
    CAST(ig_has_post = 1 AND fb_has_post = 1 AS INTEGER) AS marketing_both_platforms_active,
    CAST(ig_has_post = 1 AND fb_has_post = 0 AS INTEGER) AS marketing_only_instagram_active,
    CAST(ig_has_post = 0 AND fb_has_post = 1 AS INTEGER) AS marketing_only_facebook_active,
    CAST(ig_has_post + fb_has_post AS INTEGER) AS marketing_platforms_active_count,
    ig_views_sum + fb_total_views_sum AS marketing_total_views_meta_if_available
  FROM merged),
unified AS (
  SELECT * EXCLUDE (marketing_total_views_meta_if_available),
    CASE WHEN marketing_total_posts > 0 THEN marketing_total_reach / marketing_total_posts ELSE 0.0 END AS marketing_avg_reach_per_post,
    CASE WHEN marketing_total_posts > 0 THEN marketing_total_engagement / marketing_total_posts ELSE 0.0 END AS marketing_avg_engagement_per_post,
    CASE WHEN marketing_total_posts > 0 THEN marketing_total_views_core / marketing_total_posts ELSE 0.0 END AS marketing_avg_views_per_post_core,
    marketing_total_views_meta_if_available
  FROM u)"""


UNIFIED_TOTAL_NAMES = ["marketing_total_posts", "marketing_total_reach", "marketing_total_engagement", "marketing_total_views_core",
           "marketing_total_comments", "marketing_total_shares"]


COVERAGE = CALENDAR + "," + IG_DAILY[IG_DAILY.index("ig AS"):] + "," + FB_CORE[FB_CORE.index("fb_conf AS"):] + """,
cal_days AS (SELECT DISTINCT series_id, sale_date FROM cal)"""


EXCLUDED_METRIC_SOURCES = [("ig_daily", m) for m in ["ig_posts_count", "ig_likes_sum", "ig_reach_sum", "ig_views_sum"]] + \
        [("fb_core", m) for m in ["fb_posts_count", "fb_total_engagement_sum", "fb_total_reach_sum", "fb_total_clicks_sum"]]


NULL_PROFILE_COLUMNS = {
    "ticket_txns": [("txn_id", False), ("series_id", False), ("festival_year", False), ("order_ref", True),
                    ("created", True), ("quantity", True), ("product_name", True), ("source_file", True), ("ingested_at", False)],
    "ig_posts": [("post_id", True), ("series_id", False), ("account_username", True), ("account_name", True),
                 ("caption", True), ("duration_sec", False), ("publish_time", True), ("permalink", True), ("post_type", True)]
                + [(m, False) for m in IG_METRIC_NAMES] + [("source_file", True), ("export_row", False)],
    "fb_posts": [("post_id", True), ("series_id", False), ("export_era", True), ("source_file", True), ("export_row", False),
                 ("page_id", True), ("page_name", True), ("caption", True), ("description", True), ("permalink", True),
                 ("post_type", True), ("is_shared_post", True), ("is_crossposted", True), ("publish_time", True),
                 ("caption_type", True), ("sponsored_content_status", True)] + [(m, False) for m in FB_METRIC_NAMES],
    "lineup_artists": [("artist_row_id", False), ("series_id", False), ("festival_year", False), ("name", True),
                       ("score", False), ("followers", False), ("genre", True), ("youtube_subscribers", False),
                       ("youtube_views", False), ("headliner", False), ("headliner_2", False), ("popularity_score", False)],
}

# ------------------------------------------------------------ model table

MODEL = PADDED + "," + IG_CLEAN.lstrip() + "," + FB_CLEAN.lstrip() + f""",
mk AS (SELECT series_id, d AS sale_date, sum(fe) AS fb_total_engagement_sum, sum(fr) AS fb_total_reach_sum, sum(ig) AS ig_int FROM (
         SELECT series_id, {local_date_sql('publish_time', "'Europe/Amsterdam'")} AS d, coalesce(total_engagement, 0.0) AS fe,
                coalesce(total_reach, 0.0) AS fr, 0.0 AS ig FROM fb_clean WHERE publish_time IS NOT NULL
         UNION ALL
         SELECT series_id, {local_date_sql('publish_time', "'Europe/Amsterdam'")}, 0.0, 0.0, likes + comments + shares
         FROM ig_clean WHERE publish_time IS NOT NULL) GROUP BY ALL),
base AS (
  SELECT p.series_id, p.festival_year, p.sale_date, p.tickets_sold, p.full_weekend, p.ambassador, e.ambassador_expires,
         CAST(m.sale_date IS NOT NULL AS INTEGER) AS is_announcement,
         coalesce(m.fb_total_engagement_sum, 0.0) AS fb_total_engagement_sum, coalesce(m.fb_total_reach_sum, 0.0) AS fb_total_reach_sum,
         coalesce(m.fb_total_engagement_sum, 0.0) + coalesce(m.ig_int, 0.0) AS marketing_total_engagement,
         min(CASE WHEN p.ambassador > 0 THEN p.sale_date END) OVER (PARTITION BY p.series_id, p.festival_year) AS first_amb,
         min(p.sale_date) OVER (PARTITION BY p.series_id, p.festival_year) AS opened
  FROM padded p LEFT JOIN mk m ON m.series_id = p.series_id AND m.sale_date = p.sale_date
  LEFT JOIN editions e ON e.series_id = p.series_id AND e.festival_year = p.festival_year),
model AS (
  SELECT series_id, festival_year, sale_date, tickets_sold, CAST(sale_date - opened AS INTEGER) AS days_since_sales_open,
    {lag0('tickets_sold', 1)} AS sales_lag_1, {roll0('tickets_sold', 3)} AS sales_roll_3_prior,
    {roll0('tickets_sold', 7)} AS sales_roll_7_prior, {roll0('tickets_sold', 14)} AS sales_roll_14_prior, is_announcement,
    {lag0('tickets_sold', 14)} AS sales_lag_14, {roll0('full_weekend', 3)} AS full_weekend_roll_3d,
    {roll0('marketing_total_engagement', 7)} AS marketing_total_engagement_roll_7_prior,
    {lag0('full_weekend', 1)} AS full_weekend_lag_1d, {roll0('fb_total_engagement_sum', 7)} AS fb_total_engagement_sum_roll_7_prior,
    {roll0('fb_total_reach_sum', 7)} AS fb_total_reach_sum_roll_7_prior, {lag0('tickets_sold', 7)} AS sales_lag_7,
    {roll0('tickets_sold', 30)} AS sales_roll_30_prior, {cum0('tickets_sold')} AS cumulative_sales_prior,
    coalesce(greatest(CAST(coalesce(ambassador_expires, CAST(first_amb + INTERVAL 30 DAY AS DATE)) - sale_date AS INTEGER), 0), 0)
      AS days_until_ambassador_expires
  FROM base)"""


def naive_metrics_sql(group: str, alias: str, where: str) -> str:
    return f"""SELECT {group} AS {alias}, count(*) AS rows, avg(abs(tickets_sold - sales_lag_1)) AS mae,
  sqrt(avg((tickets_sold - sales_lag_1) ^ 2)) AS rmse,
  CASE WHEN sum((tickets_sold - m) ^ 2) = 0 THEN CASE WHEN max(abs(tickets_sold - sales_lag_1)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((tickets_sold - sales_lag_1) ^ 2) / sum((tickets_sold - m) ^ 2) END AS r2
FROM (SELECT *, avg(tickets_sold) OVER (PARTITION BY {group}) AS m FROM model WHERE {where}) GROUP BY {group}"""


NAIVE_FOLDS = MODEL + ", folds AS (" + naive_metrics_sql("festival_year", "held_out_edition", "festival_year IN (2022, 2023, 2024, 2025)") + ")"
