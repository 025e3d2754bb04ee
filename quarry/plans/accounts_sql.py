"""Reference SQL (DuckDB dialect) for the subscription jobs."""

from __future__ import annotations

FLATTEN_SUBSCRIPTIONS = """
SELECT sub_id, details.city AS city, details.plan AS plan FROM subscriptions"""

JOIN_SUBSCRIPTION_LOCATIONS = """
SELECT s.sub_id, s.details.city AS city, s.details.plan AS plan, l.location
FROM subscriptions s JOIN (SELECT DISTINCT sub_id, location FROM sub_locations) l
  ON s.sub_id = l.sub_id"""

SUBSCRIPTIONS_WITHOUT_LOCATION = """
SELECT sub_id, details.city AS city, details.plan AS plan FROM subscriptions
WHERE sub_id NOT IN (SELECT sub_id FROM sub_locations)"""

NEST_SUBSCRIPTIONS = """
SELECT s.sub_id, row(s.details.city, s.details.plan) AS details,
       COALESCE(list_sort(list(DISTINCT l.location) FILTER (l.location IS NOT NULL)), []) AS locations
FROM subscriptions s LEFT JOIN sub_locations l ON s.sub_id = l.sub_id GROUP BY ALL"""

TOWN_TRAVEL_MATRIX = """
SELECT lower(trim(s.details.city)) AS home_town, lower(trim(l.location)) AS used_town,
       COUNT(DISTINCT s.sub_id) AS subscriptions
FROM subscriptions s JOIN sub_locations l ON s.sub_id = l.sub_id
WHERE trim(s.details.city) <> '' AND trim(l.location) <> '' GROUP BY ALL"""
