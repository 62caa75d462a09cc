"""Entity resolution for person names in film credits.

Names that differ only in case, accents, punctuation, spacing or a trailing note always match.
Fuzzy matches need supporting evidence. A name maps to a more frequently credited name that differs
by one edit or by word order if their co-workers largely overlap and they never appear in the same
credit list. A name with an initial, such as 'C. Reed', maps to the full name with the greatest
co-worker overlap, then role overlap. If the best candidates tie, it is left unmatched.

Everyone in a film's credits counts as a co-worker, with lower weights for people with more films.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.text import strip_accents, words
from reelforge.operators.dedup import deduplicate_keep_first, get_top_n_per_key
from reelforge.operators.joins import join_spread
from reelforge.operators.near_match import find_one_edit_pairs
from reelforge.operators.network import score_shared_neighbours
from reelforge.plans.people.careers import film_credits
from reelforge.sinks.scratch import stage

# Minimum co-worker overlap to confirm a variant, as a count and as a fraction of its total weight.
MIN_SHARED_COWORKERS = 2
MIN_SHARED_WEIGHT = 0.5


def resolve_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every `name` in the credits to its canonical `person`; see `resolve_names`."""
    return resolve_names(film_credits(spark, data_dir))


def resolve_names(credits: DataFrame) -> DataFrame:
    """Return one row per distinct raw `name`, with its canonical name and number of `credits`.

    `person` is the person's most credited full spelling. `evidence` is the match reason:
    'same_name', 'spelling', 'typo', 'word_order' or, for initials, 'coworkers' or 'role'.
    `shared_coworkers` counts the people who have worked with both names.
    """
    keyed_credits = stage(
        credits.withColumn("key", normalize_name(F.col("person"))), "keyed-credits"
    )
    names = stage(
        keyed_credits.groupBy("key", F.col("person").alias("name")).agg(
            F.count("*").alias("credits")
        ),
        "names",
    )
    variants = stage(_confirm_variants(keyed_credits, names), "name-variants")
    corrected = join_spread(
        keyed_credits, variants, ["key"], spread_by=["imdb_id"], how="left"
    )
    corrected = corrected.select(
        "imdb_id", "role", F.coalesce("full_key", "key").alias("key")
    )
    key_mappings = variants.unionByName(
        _expand_initials(stage(corrected, "corrected-credits"))
    )

    canonical = _select_canonical_spellings(names)
    matches = key_mappings.join(canonical.toDF("full_key", "full_name"), "full_key")
    resolved = join_spread(
        names, canonical.join(matches, "key", "left"), ["key"], spread_by=["name"]
    )
    default_evidence = F.when(F.col("name") != F.col("person"), "spelling").otherwise(
        "same_name"
    )
    return resolved.select(
        "name",
        F.coalesce("full_name", "person").alias("person"),
        F.coalesce("evidence", default_evidence).alias("evidence"),
        "credits",
        F.zeroifnull("shared").alias("shared_coworkers"),
    )


def normalize_name(name: Column) -> Column:
    """Reduce a name to unaccented lowercase words, removing bracketed notes.

    Falls back to the original name if no words remain.
    """
    stripped = F.regexp_replace(name, r"\[[^\[\]]*+\]|\([^()]*+\)", " ")
    return F.coalesce(
        F.nullif(strip_accents(F.array_join(words(stripped), " ")), F.lit("")), name
    )


def _select_canonical_spellings(names: DataFrame) -> DataFrame:
    """Select the most credited spelling per `key` as `person`.

    Ties prefer mixed case, then the shorter spelling.
    """
    is_mixed_case = F.col("name").rlike(r"\p{Lu}\p{Ll}")
    rank = F.struct(-F.col("credits"), ~is_mixed_case, F.length("name"), "name")
    return deduplicate_keep_first(
        names.withColumn("rank", rank), ["key"], ["rank"]
    ).selectExpr("key", "name AS person")


def _first_initial_key() -> Column:
    return F.regexp_replace("key", r"\A(\p{L})\S*+ ", "$1 ")


def _find_candidate_variants(names: DataFrame) -> DataFrame:
    """Pair each full name `a` with the more credited names `b` that it may be a variant of."""
    full_names_by_key = names.filter(F.col("key") != _first_initial_key()).groupBy(
        "key"
    )
    credit_counts = stage(
        full_names_by_key.agg(F.sum("credits").alias("credits")), "full-names"
    )

    def build_sort_key(name: Column) -> Column:
        neg_credits = -name["credits"]
        length = F.length(name["key"])
        return F.struct(
            neg_credits.alias("fewer"), length.alias("length"), name["key"].alias("key")
        )

    sort_keys = build_sort_key(F.col("a")), build_sort_key(F.col("b"))
    typos = find_one_edit_pairs(credit_counts, "key").select(
        F.greatest(*sort_keys).alias("rank"),
        F.least(*sort_keys).alias("better"),
        F.lit("typo").alias("evidence"),
    )
    ranked = credit_counts.select(
        "key", build_sort_key(F.struct("key", "credits")).alias("rank")
    )
    tokenized = ranked.withColumn("words", F.sort_array(F.split("key", " ")))
    best_ranks = tokenized.groupBy("words").agg(F.min("rank").alias("better"))
    reordered = tokenized.join(best_ranks, "words").withColumn(
        "evidence", F.lit("word_order")
    )
    candidates = typos.unionByName(reordered, allowMissingColumns=True).filter(
        "better < rank"
    )
    return candidates.selectExpr(
        "rank.key AS a", "better.key AS b", "evidence"
    ).distinct()


def _confirm_variants(credits: DataFrame, names: DataFrame) -> DataFrame:
    """Return each confirmed variant's `key`, `full_key`, `evidence` and `shared` co-worker count."""
    pairs = stage(_find_candidate_variants(names), "look-alikes")
    likely_pairs = stage(
        pairs.join(
            score_shared_neighbours(pairs, _stage_crew_memberships(credits)), ["a", "b"]
        )
        .filter(F.col("shared") >= MIN_SHARED_COWORKERS)
        .filter(F.col("weight") >= MIN_SHARED_WEIGHT * F.col("weight_a")),
        "likely-variants",
    )
    credits_a, credits_b = (
        credits.select("imdb_id", "role", credits.key.alias(side)) for side in "ab"
    )
    co_credited = join_spread(
        credits_a, likely_pairs, ["a"], spread_by=["imdb_id"]
    ).join(credits_b, ["imdb_id", "role", "b"], "left_semi")
    valid_pairs = likely_pairs.join(
        co_credited.select("a", "b").distinct(), ["a", "b"], "left_anti"
    )
    best_matches = get_top_n_per_key(valid_pairs, ["a"], [F.desc("weight"), "b"], 1)
    direct_matches = best_matches.join(
        best_matches.selectExpr("a AS b"), "b", "left_anti"
    )
    return direct_matches.selectExpr("a AS key", "b AS full_key", "evidence", "shared")


def _expand_initials(credits: DataFrame) -> DataFrame:
    """Map each name with an initial to its best matching full name, skipping ties.

    The output schema matches `_confirm_variants`.
    """
    roles = credits.groupBy("key").agg(F.collect_set("role").alias("roles"))
    roles = roles.withColumn("a", _first_initial_key())
    abbreviated_names = roles.filter("key = a").selectExpr("a", "roles AS own_roles")
    full_names = roles.filter("key != a").withColumnRenamed("key", "b")
    pairs = join_spread(full_names, abbreviated_names, ["a"], spread_by=["b"])
    shared_roles = F.size(F.array_intersect("roles", "own_roles")).alias("roles")
    pairs = stage(pairs.select("a", "b", shared_roles), "initials")

    scored = pairs.join(
        score_shared_neighbours(pairs, _stage_crew_memberships(credits)),
        ["a", "b"],
        "left",
    ).fillna(0)
    scored = scored.filter("shared + roles > 0").withColumn(
        "fit", F.struct("weight", "roles")
    )
    top_two = get_top_n_per_key(scored, ["a"], [F.desc("fit"), "b"], 2)
    is_unambiguous = (F.count("*") == 1) | (F.min("fit") < F.max("fit"))
    matches = deduplicate_keep_first(
        top_two, ["a"], ["place"], is_clear=is_unambiguous
    ).filter("is_clear")
    evidence = "IF(shared > 0, 'coworkers', 'role') AS evidence"
    return matches.selectExpr("a AS key", "b AS full_key", evidence, "shared")


def _stage_crew_memberships(credits: DataFrame) -> DataFrame:
    return stage(
        credits.selectExpr("key AS member", "imdb_id AS `group`").distinct(), "crews"
    )
