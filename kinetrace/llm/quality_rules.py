"""Quality rules as weak supervision (Dawid and Skene 1979; Ratner et al. 2016, "Data Programming").

Each rule votes good or bad, or abstains. No label is needed: expectation-maximisation estimates from their
agreement how often each rule is right, and how many documents are good. A document is then judged by its
posterior probability, so one failed rule does not condemn it and an unreliable rule counts for little.

Everything that touches documents is a built-in expression. The votes of all documents are counted by pattern,
and the estimation runs on those counts, of which there are at most three to the power of the number of rules.

Unusual input: a null text counts as empty. On a text without words every rule abstains, which leaves the
prior. A long text is read whole. Every row is judged on its own, with or without an id. An empty table gives an
empty result. Other columns are ignored.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.text_statistics import text_statistics
from kinetrace.storage import materialize_to_parquet

GOOD, BAD, ABSTAIN = 1, -1, 0
MAX_RULES = 11

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# Every accuracy starts as if the rule had been right in 7 of 10 votes. That also settles which class is good.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.7


@dataclass(frozen=True)
class Rule:
    """Votes by SQL conditions over ``text_statistics``. Most rules know one defect, and abstain in its absence."""

    name: str
    bad: str
    good: str = "false"
    min_words: int = 1

    def vote(self) -> Column:
        too_short = F.col("n_words") < self.min_words
        return (
            F.when(too_short, ABSTAIN)
            .when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule(
        "letters",
        bad="n_non_letters / word_chars > 0.2",
        good="n_non_letters / word_chars < 0.1",
        min_words=3,
    ),
    Rule(
        "word_endings",
        bad="n_noisy_words / n_words > 0.2",
        good="n_noisy_words / n_words < 0.05",
    ),
    # The vocabulary of prose grows about as a power of its length (Heaps 1978).
    Rule(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.7)",
        good="n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule("symbols", bad="n_symbols / n_words > 0.1"),
    Rule("letterless_words", bad="n_letterless_words / n_words > 0.2"),
    Rule("capitals", bad="n_capitals / word_chars > 0.3", min_words=3),
    Rule("exclamations", bad="n_exclamations / n_words > 0.2"),
    Rule("word_length", bad="word_chars / n_words not between 3 and 10", min_words=10),
    Rule("sentences", bad="n_stops / n_words < 0.01", min_words=50),
    Rule("repetition", bad="n_repeat_words / n_words > 0.5"),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule is right when it votes."""

    good_share: float
    accuracies: Sequence[float]

    def log_odds(self, votes):
        """The log odds of good quality, given the rules' votes as a sequence or an array column."""
        weighed = (
            votes[place] * _logit(accuracy)
            for place, accuracy in enumerate(self.accuracies)
        )
        return sum(weighed, _logit(self.good_share))


def _logit(share: float) -> float:
    return math.log(share / (1 - share))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Expectation-maximisation over how many documents got each pattern of votes."""
    model = LabelModel(0.5, [_PRIOR_ACCURACY] * n_rules)
    for _ in range(_MAX_ITERATIONS):
        earlier = model
        model = _em_step(model, sorted(pattern_counts.items()))
        if (
            math.dist(
                [earlier.good_share, *earlier.accuracies],
                [model.good_share, *model.accuracies],
            )
            < _TOLERANCE
        ):
            break
    return model


def _em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
) -> LabelModel:
    n_good, n_docs = 1.0, 2
    cast, right = (
        [prior] * len(model.accuracies)
        for prior in (_PRIOR_VOTES, _PRIOR_VOTES * _PRIOR_ACCURACY)
    )
    for votes, count in pattern_counts:
        good = count / (1 + math.exp(-model.log_odds(votes)))
        n_good, n_docs = n_good + good, n_docs + count
        for rule, vote in enumerate(votes):
            if vote != ABSTAIN:
                cast[rule] += count
                right[rule] += good if vote == GOOD else count - good
    return LabelModel(
        n_good / n_docs, [hits / total for hits, total in zip(right, cast)]
    )


def score_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> tuple[DataFrame, LabelModel]:
    """Each row's ``text_statistics`` with its ``votes`` and posterior ``quality``, and the fitted model."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(
            f"give from 1 to {MAX_RULES} rules, so that the patterns of votes stay few"
        )
    votes = F.array(*(rule.vote() for rule in rules))
    voted = materialize_to_parquet(text_statistics(docs), "text-statistics").withColumn(
        "votes", votes
    )
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in voted.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    return (
        voted.withColumn("quality", 1 / (1 + F.exp(-model.log_odds(F.col("votes"))))),
        model,
    )
