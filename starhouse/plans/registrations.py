"""People who registered more than once, grouped by what their registrations share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions import trim_spaces
from starhouse.operators.components import components
from starhouse.sources.tables import read_source


def _to_lowest(rows: DataFrame, *keys: str) -> DataFrame:
    """A link (a, b) from each id to the lowest one that has the same keys.

    The lowest ids are found before the shuffle, so a key may be as frequent as it likes.
    """
    lowest = rows.groupBy(*keys).agg(F.min("reg_id").alias("b"))
    return rows.join(lowest, list(keys)).select(F.col("reg_id").alias("a"), "b")


def registration_links(registrations: DataFrame) -> DataFrame:
    """Links (a, b) between registrations that connect all those of one person.

    Two registrations match if the birthdate is equal and so is the e-mail, or the full
    names differ by at most one character. Case and outer spaces don't count. Without a
    birthdate nothing matches; blank e-mails and names don't either.

    Names are never compared pair by pair, as very many people may share a birthdate that
    is only a default. Each name is looked up without one of its characters instead: names
    that agree around the same place differ in that character only, and a name that equals
    the rest of another lacks one.
    """
    plain = lambda name: F.nullif(F.upper(trim_spaces(name)), F.lit(""))
    known = registrations.where("birthdate IS NOT NULL").select(
        "reg_id", "birthdate", plain("email").alias("email"),
        F.concat(plain("firstname"), F.lit(" "), plain("lastname")).alias("name"),  # NULL if either is
    )
    named = known.where("name IS NOT NULL")
    names = named.groupBy("birthdate", "name").agg(F.min("reg_id").alias("reg_id"))
    shortened = names.select(
        "reg_id", "birthdate",
        F.posexplode(F.expr("transform(sequence(1, char_length(name)), i -> concat(substring(name, 1, i - 1), substring(name, i + 1)))")).alias("place", "rest"),
    )
    one_less = shortened.join(names.select("birthdate", F.col("name").alias("rest"), F.col("reg_id").alias("b")), ["birthdate", "rest"])
    links = [
        _to_lowest(known.where("email IS NOT NULL"), "birthdate", "email"),
        _to_lowest(named, "birthdate", "name"),
        _to_lowest(shortened, "birthdate", "place", "rest"),
        one_less.select(F.col("reg_id").alias("a"), "b"),
    ]
    return reduce(DataFrame.unionByName, links).where("a <> b").distinct()


def duplicate_customers(registrations: DataFrame) -> DataFrame:
    """(reg_id, person_id, registrations) of everyone who registered at least twice.

    Matches carry over any number of links; ``person_id`` is the person's lowest reg_id.
    """
    people = components(registration_links(registrations)).select(F.col("id").alias("reg_id"), F.col("component").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("registrations")), "person_id").select("reg_id", "person_id", "registrations")


def duplicate_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations of people who registered several times, despite typos, new surnames or new e-mail addresses."""
    return duplicate_customers(read_source(spark, source_dir, "crm_registrations"))


# Reference SQL: every pair with one birthdate is compared, character by character.
DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE known AS (
  SELECT reg_id, birthdate, nullif(upper(trim(email, ' ')), '') AS email,
         nullif(upper(trim(firstname, ' ')), '') || ' ' || nullif(upper(trim(lastname, ' ')), '') AS name
  FROM crm_registrations WHERE birthdate IS NOT NULL),
pairs AS (
  SELECT a.reg_id AS a, b.reg_id AS b FROM known a JOIN known b ON a.birthdate = b.birthdate AND a.reg_id <> b.reg_id
  WHERE a.email = b.email
     OR (length(a.name) = length(b.name)
         AND len([i for i in range(1, length(a.name) + 1) if substring(a.name, i, 1) <> substring(b.name, i, 1)]) <= 1)
     OR (length(a.name) = length(b.name) + 1
         AND len([i for i in range(1, length(a.name) + 1) if substring(a.name, 1, i - 1) || substring(a.name, i + 1) = b.name]) > 0)
     OR (length(b.name) = length(a.name) + 1
         AND len([i for i in range(1, length(b.name) + 1) if substring(b.name, 1, i - 1) || substring(b.name, i + 1) = a.name]) > 0)),
reached AS (
  SELECT a AS reg_id, a AS other FROM pairs
  UNION SELECT reg_id, b FROM reached JOIN pairs ON other = a),
people AS (SELECT reg_id, min(other) AS person_id FROM reached GROUP BY reg_id)
SELECT reg_id, person_id, count(*) OVER (PARTITION BY person_id) AS registrations FROM people
"""
