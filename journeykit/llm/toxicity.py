"""A toxicity classifier trained with weak supervision.

Cheap labelling functions (voters) run on every document: curated lexicons, lexicons mined from
labelled examples, and regex patterns. A generative label model learns their accuracies and
correlations from the joint votes. Its posterior gives each document a soft label, which is used to
train a linear classifier. The classifier learns per-term weights, even for terms in no lexicon.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    from_json,
    length,
    lit,
    lower,
    size,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from journeykit.llm.label_models import CorrelatedVoters
from journeykit.llm.lexicons import find_terms, mine_terms
from journeykit.llm.logistic import log_odds
from journeykit.llm.spans import let
from journeykit.llm.staging import repartition_small_input, stage
from journeykit.runtime import create_local_df, release_snapshots

# Common abusive English terms by category. A trailing * matches any suffix.
LEXICONS = {
    "insults": "clown cretin idiot idiot* imbecile jerk loser moron moron*".split(),
    "contempt": "brainless disgusting dumb pathetic stupid worthless".split(),
    "degradation": "filth scum scumbag subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch bullshit fuck fuck* shit".split(),
}
# Regexes for hostile phrases and obfuscated profanity, matched against lowercased text.
PATTERNS = {
    "name_calling": r"you(?:'re| are) (?:such |just )?(?:an? )?(?:idiot|fool|joke|loser|stupid)",
    "threat": r"(?:kill|hurt|destroy|hate) you(?:rself)?\b",
    "dismissal": r"(?:shut up|go to hell|drop dead|nobody likes you)\b",
    "masked": r"(?:f[*#@]+ck|sh[*#!1]t\b|b[*#!1]tch)",
}
MINED_VOTERS = 4
DENSE_CHARS_PER_HIT = 1_500
# These voters cover all lexicons, so not firing is a non-toxic vote rather than an abstention.
TWO_SIDED_VOTERS = ("any_term", "several_terms", "dense_terms")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: voter names, their label model, and the classifier's feature weights."""

    voters: list[str]
    label_model: CorrelatedVoters
    intercept: float
    weights: dict[str, float]

    def score(self, features: Column) -> Column:
        """Return a toxicity score from 0 to 1 for an array of feature names."""
        weights = from_json(lit(json.dumps(self.weights)), "map<string, double>")
        margin = aggregate(
            features,
            lit(self.intercept),
            lambda acc, name: acc + coalesce(try_element_at(weights, name), lit(0.0)),
        )
        return 1 / (1 + exp(-margin))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> tuple[DataFrame, ToxicityModel]:
    """Return ``doc_id``, ``score`` and matched lexicon ``terms`` per row, plus the fitted model.

    ``labels`` has ``doc_id`` and a 0/1 ``label``, and may be empty. Other label values are ignored,
    and conflicting labels resolve to 1. Terms are mined from at most ``max_examples`` labelled
    documents, sampled by hash. The label model and the classifier are trained on all documents.

    Scores depend only on the text. Null and empty texts score the same as any text with no
    matches, duplicate rows get identical scores, and rows with null ids are kept.
    """
    texts = repartition_small_input(docs.select("doc_id", "text"))
    gold_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = gold_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = texts.join(broadcast(sampled_labels), "doc_id").groupBy("text")
    examples = stage(examples.agg(F.max("label").alias("label")))
    curated_terms = [term for terms in LEXICONS.values() for term in terms]
    mined_terms, candidate_terms = mine_terms(
        repartition_small_input(examples), curated_terms
    )
    release_snapshots(examples)

    lexicon_terms = [*curated_terms, *mined_terms]
    vocabulary = sorted({*lexicon_terms, *candidate_terms})
    matches = stage(texts.select("doc_id", *_match_columns(col("text"), vocabulary)))
    matches = matches.withColumn(
        "hits", F.filter("terms", lambda term: term.isin(lexicon_terms))
    )
    voters = _build_voters(mined_terms)
    vote_mask = sum(
        when(vote, 1 << bit).otherwise(0) for bit, vote in enumerate(voters.values())
    )
    votes = matches.select(
        "doc_id", "hits", vote_mask.alias("votes"), _build_features(voters)
    )

    counts = (
        votes.join(gold_labels, "doc_id", "left")
        .groupBy("features", "votes", "label")
        .count()
    )
    counts = stage(counts)
    label_model, posteriors = _fit_label_model(counts, list(voters))
    train = counts.join(broadcast(posteriors), "votes")
    train = train.select(
        "features", "count", coalesce("label", "posterior").alias("target")
    )
    model = ToxicityModel(list(voters), label_model, *_fit_classifier(train))
    release_snapshots(counts)
    score = model.score(col("features")).alias("score")
    return votes.select("doc_id", score, array_distinct("hits").alias("terms")), model


def _match_columns(text: Column, vocabulary: Sequence[str]) -> list[Column]:
    def match_patterns(lowercased: Column) -> Column:
        names = [
            when(lowercased.rlike(regex), name) for name, regex in PATTERNS.items()
        ]
        return array_compact(array(*names))

    return [
        find_terms(text, vocabulary).alias("terms"),
        let(lower(text), match_patterns).alias("patterns"),
        coalesce(length(text), lit(0)).alias("chars"),
    ]


def _build_voters(mined: Sequence[str]) -> dict[str, Column]:
    n_hits = size("hits")
    lexicons = {
        **LEXICONS,
        **{f"mined_{i}": mined[i::MINED_VOTERS] for i in range(MINED_VOTERS)},
    }
    return {
        "any_term": n_hits >= 1,
        "several_terms": n_hits >= 2,
        "term_and_suspect": (n_hits >= 1) & (size("terms") > n_hits),
        "dense_terms": n_hits * DENSE_CHARS_PER_HIT > col("chars"),
        **{
            name: arrays_overlap("hits", lit(terms))
            for name, terms in lexicons.items()
            if terms
        },
        **{name: array_contains("patterns", name) for name in PATTERNS},
    }


def _build_features(voters: dict[str, Column]) -> Column:
    """Build the feature array from the matched terms and the names of the voters that fired."""
    fired = [when(vote, f"<{name}>") for name, vote in voters.items()]
    return concat("terms", array_compact(array(*fired))).alias("features")


def _fit_label_model(
    counts_df: DataFrame, voters: list[str]
) -> tuple[CorrelatedVoters, DataFrame]:
    """Fit the label model and return it with a ``(votes, posterior)`` DataFrame.

    The histogram collected to the driver is bounded: n voters produce at most 2 ** n vote patterns.
    """
    label = coalesce(col("label").cast("long"), lit(-1))
    histogram = sorted(counts_df.groupBy("votes", label).agg(F.sum("count")).collect())
    vote_masks, labels, counts = np.array(histogram, dtype=np.int64).reshape(-1, 3).T
    fired = vote_masks[:, None] >> np.arange(len(voters)) & 1
    can_abstain = ~np.isin(voters, TWO_SIDED_VOTERS)
    model = CorrelatedVoters.fit(
        fired, counts, np.where(labels < 0, np.nan, labels), can_abstain
    )
    posteriors = dict(
        zip(vote_masks.tolist(), model.posterior(fired).tolist(), strict=True)
    )
    schema = StructType.fromDDL("votes int, posterior double")
    return model, create_local_df(counts_df.sparkSession, posteriors.items(), schema)


def _fit_classifier(train: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression on soft labels and return its intercept and feature weights.

    Each row is expanded into a toxic and a non-toxic example, weighted by its target.
    """
    names = sorted(
        row[0] for row in train.select(explode("features")).distinct().collect()
    )
    smoothed = "0.001 + 0.998 * target"
    n_docs, n_toxic = train.selectExpr(
        "sum(count)", f"sum(count * ({smoothed}))"
    ).first()
    if not names:
        return float(log_odds(n_toxic / n_docs)) if n_docs else 0.0, {}
    weighted_labels = expr(
        f"stack(2, 1D, count * ({smoothed}), 0D, count * (1 - ({smoothed}))) AS (toxic, weight)"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        names, inputCol="features", outputCol="vector"
    )
    model = LogisticRegression(
        featuresCol="vector",
        labelCol="toxic",
        weightCol="weight",
        regParam=0.5 / n_docs,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    ).fit(vectorizer.transform(train.select("features", weighted_labels)))
    return model.intercept, dict(
        zip(names, model.coefficients.toArray().tolist(), strict=True)
    )
