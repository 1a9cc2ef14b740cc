"""Card extracts, filters, links and period counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.geometry import is_finite, point
from cellcast.functions.timecols import MICROS_PER_HOUR, hour_floor, local_date, period
from cellcast.operators.cards import (CITY_NAME, DEFAULT_CUTOFF, DEFAULT_EXCLUDED_IDS, attach_cards, current_cards, exclude_ids,
                                      in_city, modified_after, with_victims)
from cellcast.operators.nearest import nearest_landmarks
from cellcast.operators.series import count_by_period, join_close_spans
from cellcast.operators.sizing import bounded
from cellcast.operators.spatial_join import rect_join
from cellcast.plans import inputs
from cellcast.plans import reference_sql as R
from cellcast.session import materialize
from cellcast.sources.ranges import read_in_ranges
from cellcast.sources.tables import read_table

# Rows in the trial extract.
SAMPLE_ROWS = 1500
# Calls from one address further apart than this are about different events.
EPISODE_GAP_MINUTES = 30


def _geocoded_changes(spark: SparkSession, folder: str, cutoff, excluded, victims_only: bool) -> DataFrame:
    cur = inputs.current(spark, folder)
    if victims_only:
        cur = with_victims(cur, inputs.victims(spark, folder))
    cur = modified_after(cur, cutoff).select(
        F.col("id").alias("_cid"), "addresstext", "modifieddatetime")
    coords = exclude_ids(inputs.coordinates(spark, folder), excluded)
    return coords.join(cur, coords["id"] == cur["_cid"]).drop("_cid")


def hourly_incident_extract(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF,
                            excluded=DEFAULT_EXCLUDED_IDS) -> DataFrame:
    """Geocoded cards changed after the cutoff, change time cut to the hour, without repeats."""
    j = _geocoded_changes(spark, folder, cutoff, excluded, victims_only=False)
    return j.select("latitude", "longitude", "id", "addresstext",
                    hour_floor("modifieddatetime").alias("createddatetime")).distinct()


def victim_daily_extract(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF,
                         excluded=DEFAULT_EXCLUDED_IDS) -> DataFrame:
    """As the hourly extract, for cards with victims, with the local change day."""
    j = _geocoded_changes(spark, folder, cutoff, excluded, victims_only=True)
    return j.select("latitude", "longitude", "id", "addresstext",
                    local_date("modifieddatetime").alias("createddatetime")).distinct()


def card_location_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every coordinate row with its card's details, kept when it has no card."""
    j = attach_cards(inputs.coordinates(spark, folder), inputs.current(spark, folder), "left",
                     ("createddatetime", "addresstext", "applicantlocation"))
    return j.select("id", "gps_id", "createddatetime", "addresstext", "applicantlocation", "longitude", "latitude")


def gps_card_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate rows that have a card, with the card's details."""
    j = attach_cards(inputs.coordinates(spark, folder), inputs.current(spark, folder), "inner",
                     ("addresstext", "createddatetime", "modifieddatetime"))
    return j.select("id", "latitude", "longitude", "addresstext", "createddatetime", "modifieddatetime")


def incident_sample_extract(spark: SparkSession, folder: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``rows`` rows by gps_id of the left-join extract, hourly creation times.

    The join keeps every coordinate row once, so the rows are chosen before it and
    only their cards are versioned.
    """
    first = materialize(inputs.coordinates(spark, folder).orderBy("id").limit(rows))
    cards = inputs.cards(spark, folder).join(F.broadcast(first.select("id").distinct()), "id", "left_semi")
    j = attach_cards(first, current_cards(cards), "left", ("createddatetime", "addresstext"))
    out = j.select("id", "gps_id", "addresstext", "longitude", "latitude",
                   hour_floor("createddatetime").alias("createddatetime"))
    return out.orderBy("gps_id")


def offender_card_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The whole offender table, read in parallel ranges of offender_id."""
    return read_in_ranges(read_table(spark, folder, inputs.OFFENDERS), "offender_id")


def card_source_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The whole card table, read in parallel id ranges without loss or repeats."""
    return read_in_ranges(inputs.cards(spark, folder), "id")


def victim_cards_in_city(spark: SparkSession, folder: str) -> DataFrame:
    """The city's cards with victims and their local incident day, in id order."""
    cur = with_victims(in_city(inputs.current(spark, folder)), inputs.victims(spark, folder))
    return cur.select("id", "addresscode", "addresstext", local_date("datetime").alias("day")).orderBy("id")


def victim_card_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Current cards with at least one victim, each once."""
    return with_victims(inputs.current(spark, folder), inputs.victims(spark, folder))


def city_address_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows whose address mentions the city, exact code points."""
    return in_city(inputs.cards(spark, folder))


def modified_since_filter(spark: SparkSession, folder: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Card rows modified strictly after the cutoff."""
    return modified_after(inputs.cards(spark, folder), cutoff)


def excluded_id_filter(spark: SparkSession, folder: str, excluded=DEFAULT_EXCLUDED_IDS) -> DataFrame:
    """Coordinate rows whose id is not on the exclusion list."""
    return exclude_ids(inputs.coordinates(spark, folder), excluded)


def point_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate rows as points, x = latitude and y = longitude."""
    c = inputs.coordinates(spark, folder)
    return c.where(is_finite("latitude") & is_finite("longitude")).select(
        "id", point("latitude", "longitude").alias("pt"))


def victim_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The city's cards with victims per local day, as a double."""
    cur = with_victims(in_city(inputs.current(spark, folder)), inputs.victims(spark, folder))
    return count_by_period(cur, "datetime", "day", name="datetime", as_double=True).select("count", "datetime")


def daily_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current cards per local incident day, as a double."""
    cur = inputs.current(spark, folder)
    return count_by_period(cur, "datetime", "day", name="datetime", as_double=True).select("count", "datetime")


def hourly_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current cards per hour of incident time."""
    cur = inputs.current(spark, folder)
    return count_by_period(cur, "datetime", "hour", name="hour", out="n_cards").select("hour", "n_cards")


def creation_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the incident current cards were created, in whole hours.

    One row per delay (floor of hours from ``datetime`` to ``createddatetime``)
    with the number of cards, so a stream's allowed lateness can be chosen
    from the data.  Cards created before their incident time get a negative
    delay; nothing is capped.
    """
    cur = inputs.current(spark, folder)
    hours = F.floor((F.unix_micros("createddatetime") - F.unix_micros("datetime")) / F.lit(MICROS_PER_HOUR))
    return cur.groupBy(hours.cast("bigint").alias("delay_hours")).agg(F.count(F.lit(1)).alias("n_cards"))


def incident_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Hour and local day of every current card's creation time."""
    cur = inputs.current(spark, folder)
    return cur.select("id", period("createddatetime", "hour").alias("created_hour"),
                      period("createddatetime", "day").alias("created_day"))


def address_call_episodes(spark: SparkSession, folder: str, gap_minutes: int = EPISODE_GAP_MINUTES) -> DataFrame:
    """Runs of calls from one address with at most ``gap_minutes`` between neighbours.

    Calls are joined within each hour first, so that an address with a large
    share of all calls spreads over many tasks; what is left per address then
    depends on the calendar alone.
    """
    calls = inputs.current(spark, folder).where("addresscode is not null").select(
        "addresscode", F.date_trunc("hour", "datetime").alias("_hour"), F.col("datetime").alias("started"),
        F.col("datetime").alias("ended"), F.lit(1).cast("bigint").alias("n_cards"))
    hourly = join_close_spans(calls, ["addresscode", "_hour"], gap_minutes)
    return join_close_spans(hourly.drop("_hour"), ["addresscode"], gap_minutes)


def card_geocode_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every current card with the best position known for it, and the rule that gave it.

    ``own``: the card's coordinates lie in the planning grid; ``swapped``: they
    do once exchanged; ``address``: the commonest own position of its address;
    ``none``: no position.
    """
    stored = inputs.coordinates(spark, folder).dropDuplicates(["id"])
    readings = stored.select("id", F.explode(F.array(
        F.struct(F.lit(0).alias("rank"), "latitude", "longitude"),
        F.struct(F.lit(1).alias("rank"), F.col("longitude").alias("latitude"), F.col("latitude").alias("longitude")),
    )).alias("p")).select("id", "p.*")
    usable = rect_join(readings, inputs.cells(spark, folder), "latitude", "longitude", boundary=True)
    placed = usable.groupBy(F.col("id").alias("_pid")).agg(F.min(F.struct("rank", "latitude", "longitude")).alias("_p"))
    cards = inputs.current(spark, folder).select("id", "addresscode")
    cards = materialize(cards.join(placed, cards["id"] == placed["_pid"], "left").select("id", "addresscode", "_p.*"))
    shared = cards.where("rank = 0 and addresscode is not null").groupBy("addresscode", "latitude", "longitude").agg(
        (-F.count(F.lit(1))).alias("n"))
    address = shared.groupBy(F.col("addresscode").alias("_code")).agg(F.min(F.struct("n", "latitude", "longitude")).alias("_a"))
    found = cards.join(bounded(address), (cards["addresscode"] == F.col("_code")) & cards["rank"].isNull(), "left")
    source = (F.when(F.col("rank") == 0, "own").when(F.col("rank") == 1, "swapped")
              .when(F.col("_a").isNotNull(), "address").otherwise("none"))
    return found.select("id", *[F.coalesce(c, F.col("_a")[c]).alias(c) for c in ("latitude", "longitude")],
                        source.alias("source"))


def nearest_landmark_join(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest point of interest of every kind for each carded point, and its distance.

    The search runs once per distinct position; many cards share one.
    """
    points = materialize(inputs.carded_points(spark, folder).select("id", "latitude", "longitude"))
    places = points.select(F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    found = materialize(nearest_landmarks(places, read_table(spark, folder, inputs.CITY_POINTS)))
    return points.join(bounded(found), (F.col("longitude") == F.col("x")) & (F.col("latitude") == F.col("y"))).select(
        "id", "kind", "point_id", "distance_m")


# --- Reference SQL (DuckDB) stating each result; the tests compare the jobs with it.

_EXCLUDED = ", ".join(str(i) for i in DEFAULT_EXCLUDED_IDS)
_CUTOFF = "TIMESTAMPTZ '2017-07-23 21:00:00+00'"

HOURLY_INCIDENT_EXTRACT_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT DISTINCT g.latitude, g.longitude, g.id, c.addresstext, {R.hour_floor('c.modifieddatetime')} AS createddatetime
FROM card_coordinates g JOIN cur c ON g.id = c.id
WHERE c.modifieddatetime IS NOT NULL AND c.modifieddatetime > {_CUTOFF} AND g.id NOT IN ({_EXCLUDED})
"""

VICTIM_DAILY_EXTRACT_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT DISTINCT g.latitude, g.longitude, g.id, c.addresstext, {R.local_date('c.modifieddatetime')} AS createddatetime
FROM card_coordinates g JOIN cur c ON g.id = c.id
WHERE c.modifieddatetime IS NOT NULL AND c.modifieddatetime > {_CUTOFF} AND g.id NOT IN ({_EXCLUDED})
  AND c.id IN (SELECT cardid FROM card_victims)
"""

CARD_LOCATION_EXTRACT_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT c.id, g.id AS gps_id, c.createddatetime, c.addresstext, c.applicantlocation, g.longitude, g.latitude
FROM card_coordinates g LEFT JOIN cur c ON g.id = c.id
"""

GPS_CARD_INNER_JOIN_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT g.id, g.latitude, g.longitude, c.addresstext, c.createddatetime, c.modifieddatetime
FROM card_coordinates g JOIN cur c ON g.id = c.id
"""

INCIDENT_SAMPLE_EXTRACT_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT c.id, g.id AS gps_id, c.addresstext, g.longitude, g.latitude,
       {R.hour_floor('c.createddatetime')} AS createddatetime
FROM card_coordinates g LEFT JOIN cur c ON g.id = c.id
ORDER BY g.id LIMIT {SAMPLE_ROWS}
"""

OFFENDER_CARD_EXTRACT_SQL = "SELECT offender_id, cardid, status FROM card_offenders"

CARD_SOURCE_EXTRACT_SQL = """
SELECT id, addresscode, addresstext, applicantlocation, datetime, createddatetime, modifieddatetime FROM call_cards
"""

VICTIM_CARDS_IN_CITY_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT id, addresscode, addresstext, {R.local_date('datetime')} AS day
FROM cur WHERE contains(addresstext, '{CITY_NAME}') AND id IN (SELECT cardid FROM card_victims)
ORDER BY id
"""

VICTIM_CARD_SEMI_JOIN_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT * FROM cur WHERE id IN (SELECT cardid FROM card_victims)
"""

CITY_ADDRESS_FILTER_SQL = f"SELECT * FROM call_cards WHERE contains(addresstext, '{CITY_NAME}')"

MODIFIED_SINCE_FILTER_SQL = f"SELECT * FROM call_cards WHERE modifieddatetime > {_CUTOFF}"

EXCLUDED_ID_FILTER_SQL = f"SELECT * FROM card_coordinates WHERE id NOT IN ({_EXCLUDED})"

POINT_LAYER_BUILD_SQL = """
SELECT id, {'x': latitude, 'y': longitude} AS pt FROM card_coordinates
WHERE isfinite(latitude) AND isfinite(longitude)
"""

VICTIM_DAILY_COUNTS_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT CAST(count(*) AS DOUBLE) AS count, {R.local_date('datetime')} AS datetime
FROM cur WHERE contains(addresstext, '{CITY_NAME}') AND id IN (SELECT cardid FROM card_victims)
GROUP BY 2
"""

DAILY_INCIDENT_COUNTS_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT CAST(count(*) AS DOUBLE) AS count, {R.local_date('datetime')} AS datetime FROM cur GROUP BY 2
"""

HOURLY_INCIDENT_COUNTS_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT {R.hour_floor('datetime')} AS hour, count(*) AS n_cards FROM cur GROUP BY 1
"""

INCIDENT_TIME_BUCKETS_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT id, {R.hour_floor('createddatetime')} AS created_hour, {R.local_date('createddatetime')} AS created_day FROM cur
"""

CREATION_DELAY_PROFILE_SQL = f"""
WITH {R.CURRENT_CARDS}
SELECT CAST(floor((epoch_us(createddatetime) - epoch_us(datetime)) / 3600000000) AS BIGINT) AS delay_hours,
       count(*) AS n_cards
FROM cur GROUP BY 1
"""

ADDRESS_CALL_EPISODES_SQL = f"""
WITH {R.CURRENT_CARDS},
c AS (SELECT addresscode, datetime, lag(datetime) OVER (PARTITION BY addresscode ORDER BY datetime) AS prev
      FROM cur WHERE addresscode IS NOT NULL),
e AS (SELECT addresscode, datetime,
             sum(CASE WHEN prev IS NULL OR datetime - prev > INTERVAL {EPISODE_GAP_MINUTES} MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY addresscode ORDER BY datetime) AS episode
      FROM c)
SELECT addresscode, min(datetime) AS started, max(datetime) AS ended, count(*) AS n_cards
FROM e GROUP BY addresscode, episode
"""

CARD_GEOCODE_REPAIR_SQL = f"""
WITH {R.CURRENT_CARDS}, {R.CELLS},
xy AS (SELECT DISTINCT id, latitude, longitude FROM card_coordinates WHERE isfinite(latitude) AND isfinite(longitude)),
own AS (SELECT DISTINCT id, latitude, longitude FROM xy JOIN cells
          ON latitude BETWEEN min_x AND max_x AND longitude BETWEEN min_y AND max_y),
swapped AS (SELECT DISTINCT id, longitude AS latitude, latitude AS longitude FROM xy JOIN cells
              ON longitude BETWEEN min_x AND max_x AND latitude BETWEEN min_y AND max_y),
address AS (SELECT addresscode, latitude, longitude FROM cur JOIN own USING (id) WHERE addresscode IS NOT NULL
            GROUP BY addresscode, latitude, longitude
            QUALIFY row_number() OVER (PARTITION BY addresscode ORDER BY count(*) DESC, latitude, longitude) = 1)
SELECT c.id, coalesce(o.latitude, s.latitude, a.latitude) AS latitude,
       coalesce(o.longitude, s.longitude, a.longitude) AS longitude,
       CASE WHEN o.id IS NOT NULL THEN 'own' WHEN s.id IS NOT NULL THEN 'swapped'
            WHEN a.addresscode IS NOT NULL THEN 'address' ELSE 'none' END AS source
FROM cur c LEFT JOIN own o ON o.id = c.id LEFT JOIN swapped s ON s.id = c.id
LEFT JOIN address a ON a.addresscode = c.addresscode
"""

NEAREST_LANDMARK_JOIN_SQL = """
WITH pts AS (SELECT DISTINCT id, latitude, longitude FROM card_coordinates
             WHERE isfinite(latitude) AND isfinite(longitude) AND id IN (SELECT id FROM call_cards)),
far AS (SELECT p.id, c.kind, c.point_id, 2 * 6378137.0 * asin(sqrt(least(1.0,
          pow(sin((radians(c.y) - radians(p.latitude)) / 2), 2) + cos(radians(p.latitude)) * cos(radians(c.y))
          * pow(sin((radians(c.x) - radians(p.longitude)) / 2), 2)))) AS distance_m
        FROM pts p CROSS JOIN city_points c)
SELECT id, kind, point_id, distance_m FROM far
QUALIFY row_number() OVER (PARTITION BY id, kind ORDER BY distance_m, point_id) = 1
"""
