"""Customers entered more than once, found by shared email and similar name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2  # between two spellings of a name


def _plain(text: str) -> Column:
    """Text without outer blanks and in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def _shortened(names: Column) -> Column:
    """Every text that the names give when one character is left out."""
    cut = lambda s: F.transform(F.when(F.char_length(s) > 0, F.sequence(F.lit(1), F.char_length(s))).otherwise(F.array().cast("array<int>")),
                                lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))
    return F.array_distinct(F.flatten(F.transform(names, cut)))


def _similar(people: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of people with one email whose names are EDITS edits apart at most.

    Such names have a text in common once up to EDITS characters are left out of each, so
    only names that meet in one are compared, not all that share an email.
    """
    shared = people.groupBy("mail").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("mail")
    texts = [F.array("called")]
    for _ in range(EDITS):
        texts.append(_shortened(texts[-1]))
    met = people.join(shared, "mail", "left_semi").select("mail", "called", "person", F.explode(F.array_distinct(F.concat(*texts))).alias("text"))
    side = lambda x: met.select("mail", "text", F.col("person").alias(x), F.col("called").alias("called_" + x))
    return (side("a").join(side("b"), ["mail", "text"]).where("a < b").select("a", "b", "called_a", "called_b").distinct()
            .where(F.levenshtein("called_a", "called_b") <= EDITS).select("a", "b"))


def _smallest_linked(links: DataFrame) -> DataFrame:
    """``person`` and ``root``, the smallest person that a chain of links leads to."""
    both = links.union(links.select("b", "a")).checkpoint(eager=True)
    roots = both.groupBy(F.col("a").alias("person")).agg(F.min(F.least("a", "b")).alias("root")).checkpoint(eager=True)
    while True:
        near = both.join(roots.withColumnRenamed("person", "b"), "b").groupBy(F.col("a").alias("person")).agg(F.min("root").alias("near"))
        moved = roots.join(near, "person").select("person", F.least("root", "near").alias("root"), (F.col("near") < F.col("root")).alias("moved")).checkpoint(eager=True)
        roots = moved.select("person", "root")
        if moved.where("moved").isEmpty():
            return roots


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers in groups of two or more that look like one person, so that they can be merged.

    Two customers match if their emails are equal and their names at most EDITS edits apart,
    both without outer blanks and in lower case; chains of matches form one group, named by its
    smallest ``customer_id``. A NULL or blank name or email matches nobody.
    """
    known = (customers.select("customer_id", "name", "email", _plain("email").alias("mail"), _plain("name").alias("called"))
             .where("customer_id IS NOT NULL AND mail IS NOT NULL AND called IS NOT NULL"))
    people = known.groupBy("mail", "called").agg(F.min("customer_id").alias("person"), F.count(F.lit(1)).alias("entries")).checkpoint(eager=True)
    grouped = (people.join(_smallest_linked(_similar(people)), "person", "left").withColumn("group_id", F.coalesce("root", "person")))
    sizes = grouped.groupBy("group_id").agg(F.sum("entries").alias("group_size")).where("group_size > 1")
    return (known.join(grouped.select("mail", "called", "group_id").join(sizes, "group_id"), ["mail", "called"])
            .select("customer_id", "group_id", "group_size", "name", "email"))
