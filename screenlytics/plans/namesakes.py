"""Which person records that share a name belong to one person."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlytics.operators.graph import connected_components
from screenlytics.session import checkpoint_dir

# Records are joined if they belong to one person with at least this probability.
LEAST_PROBABILITY = 0.8
# What is assumed of two records with one name before any are seen, worth this many pairs: the share that are one
# person, and of those, the shares linked by a title and with equal birth years.
ASSUMED, ASSUMED_PAIRS = (0.5, 0.5, 0.95), 4
EM_STEPS = 200
# Weights are learned from names with at most this many records, as all pairs of these can be looked at.
MOST_HOLDERS = 4


@dataclass(frozen=True)
class MatchWeights:
    """How likely each sign is for two records of one person, and for two people who merely share a name."""

    # For a name with two records. With more, each pair has its share.
    same_person: float
    linked_if_same: float
    linked_by_chance: float
    year_if_same: float
    year_by_chance: float

    def odds(self, linked: Column, same_year: Column, holders: Column) -> Column:
        """The odds that two of a name's ``holders`` records are one person's. An unknown year says nothing."""
        ratio = lambda sign, same, chance: F.when(sign, same / chance).when(~sign, (1 - same) / (1 - chance)).otherwise(1.0)
        prior = self.same_person / (holders - 1)
        return prior / (1 - prior) * ratio(linked, self.linked_if_same, self.linked_by_chance) * ratio(same_year, self.year_if_same, self.year_by_chance)


def _records(people: DataFrame) -> DataFrame:
    """A row per record, with the form in which names are compared and the number of records that hold the name."""
    name = F.lower(F.trim(F.regexp_replace("primaryName", r"(?U)\s+", " ")))
    records = people.where("personNo is not null").groupBy("personNo").agg(F.min(name).alias("name"), F.min("birthYear").alias("birthYear"))
    named = records.where("name != ''")
    return named.join(named.groupBy("name").agg(F.count(F.lit(1)).alias("holders")), "name")


def _title_links(records: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pairs of namesakes (a < b) that a title links: one is known for it, the other is credited in it or known for it too.

    Each meets only the one who is credited, or the first known for it if none is. A title that credits several people of the name
    doesn't tell which of them is meant, and links none.
    """
    named = mentions.join(records.where("holders > 1").select("personNo", "name"), "personNo")
    credited = F.count_if("credited")
    others = named.groupBy("name", "titleNo").agg(F.count(F.lit(1)).alias("n"), credited.alias("credited_in"), F.coalesce(F.min(F.when(F.col("credited"), F.col("personNo"))), F.min("personNo")).alias("other"))
    met = named.join(others.where("n > 1 and credited_in <= 1").select("name", "titleNo", "other"), ["name", "titleNo"]).where("personNo != other")
    return met.select(F.least("personNo", "other").alias("a"), F.greatest("personNo", "other").alias("b")).distinct()


def _learn_weights(records: DataFrame, mentions: DataFrame, links: DataFrame) -> MatchWeights:
    """Estimate match weights without labelled pairs.

    How often signs agree by chance is counted over all records, for titles over those of different names. The rest is learned by expectation
    maximisation from pairs of records whose name few others hold. Only sums come to the driver.
    """
    n = F.sum("n")
    years = records.where("birthYear is not null").groupBy("birthYear").agg(F.count(F.lit(1)).cast("double").alias("n"))
    year_chance = years.agg(F.sum(F.col("n") * F.col("n")) / (n * n)).first()[0] or 0.0
    total = records.count()
    count = lambda c: F.count_if(c).cast("double")
    known_for, credited_in, both = count(F.col("known")), count(F.col("credited")), count(F.col("known") & F.col("credited"))
    met = (known_for * credited_in - both + (known_for - both) * (known_for - both - 1) / 2).alias("n")
    sum_of = lambda groups: groups.agg(met).agg(n).first()[0] or 0.0
    named = mentions.join(records.select("personNo", "name"), "personNo")
    link_chance = 2 * (sum_of(named.groupBy("titleNo")) - sum_of(named.groupBy("name", "titleNo"))) / max(total * (total - 1), 1)
    chance = [min(max(c, 1e-9), 0.5) for c in (link_chance, year_chance)]

    few = records.where(F.col("holders").between(2, MOST_HOLDERS))
    other = few.select("name", F.col("personNo").alias("b"), F.col("birthYear").alias("other_year"))
    pairs = few.withColumnRenamed("personNo", "a").join(other, "name").where("a < b").join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left")
    seen = pairs.groupBy("holders", F.coalesce("linked", F.lit(False)).alias("linked"), (F.col("birthYear") == F.col("other_year")).alias("same_year")).count().collect()
    same, if_same = ASSUMED[0], list(ASSUMED[1:])
    for _ in range(EM_STEPS):
        # For the prior and for each sign: pairs that are one person's, and all pairs it is taken from.
        sums = [[ASSUMED_PAIRS * share, ASSUMED_PAIRS] for share in ASSUMED]
        for holders, linked, same_year, count_seen in seen:
            prior = same / (holders - 1)
            odds = prior / (1 - prior)
            signs = [linked, same_year]
            for sign, m, u in zip(signs, if_same, chance):
                odds *= 1 if sign is None else m / u if sign else (1 - m) / (1 - u)
            matched = count_seen * odds / (1 + odds)
            sums[0][0] += matched
            sums[0][1] += count_seen / (holders - 1)
            for i, sign in enumerate(signs, 1):
                if sign is not None:
                    sums[i][0] += matched * sign
                    sums[i][1] += matched
        same, *if_same = (min(part / whole, 0.999) for part, whole in sums)
    return MatchWeights(same, if_same[0], chance[0], if_same[1], chance[1])


def resolve_namesakes(people: DataFrame, credits: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Group the records of ``people`` (personNo, primaryName, birthYear, knownForTitles) that are one person's.

    Two records of one name, whatever its case and spaces, are compared by their birth years and by titles that one is known for and
    the other is known for or credited in (``credits``: titleNo, personNo). The more records hold a name, the more it takes to join two of them.
    Records joined to a common third are one person's too. Returns a row per record: personNo, person (the smallest number
    among the person's records) and records (how many these are). Records without a name stand alone; repeated rows count once.

    Namesakes are never all compared: a record meets one other at each of its titles, and the first one born in its year. Under a name so
    frequent that an equal year can't be enough, years bring no records together.
    """
    checkpoint_dir(people.sparkSession)
    records = _records(people).checkpoint()
    flagged = lambda rows, known: rows.select("personNo", "titleNo", F.lit(known).alias("known"), F.lit(not known).alias("credited"))
    rows = flagged(people.select("personNo", F.explode("knownForTitles").alias("titleNo")), True).unionByName(flagged(credits, False))
    mentions = rows.dropna().groupBy("personNo", "titleNo").agg(F.max("known").alias("known"), F.max("credited").alias("credited")).checkpoint()
    links = _title_links(records, mentions).checkpoint()
    weights = _learn_weights(records, mentions, links)

    year_is_enough = weights.odds(F.lit(False), F.lit(True), F.col("holders")) >= least_probability / (1 - least_probability)
    born = records.where((F.col("holders") > 1) & F.col("birthYear").isNotNull() & year_is_enough)
    first = born.groupBy("name", "birthYear").agg(F.min("personNo").alias("a"))
    by_year = born.join(first, ["name", "birthYear"]).where("a < personNo").select("a", F.col("personNo").alias("b"))

    side = lambda key: records.select(F.col("personNo").alias(key), F.col("birthYear").alias(f"year_{key}"), "holders")
    compared = links.join(side("a"), "a").join(side("b").drop("holders"), "b")
    likely = weights.odds(F.lit(True), F.col("year_a") == F.col("year_b"), F.col("holders")) >= least_probability / (1 - least_probability)
    edges = compared.where(likely).select("a", "b").unionByName(by_year)
    nodes = people.where("personNo is not null").select(F.col("personNo").alias("node"))
    found = connected_components(nodes, edges.toDF("src", "dst"))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("records"))
    return found.join(sizes, "component").select(F.col("node").alias("personNo"), F.col("component").alias("person"), "records")
