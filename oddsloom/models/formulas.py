"""Predictor columns for each model in the churn study."""

from __future__ import annotations

LABEL = "inactive"
IDLE_DAYS = "daysSinceLastBet"

# Logistic regression predictors, keyed by model number. The label is derived from the last model's
# predictor, so that model has perfect separation and no finite coefficient estimates.
LOGIT_MODELS = {
    1: ("bettingDaysLast30Days",),
    2: ("numBetsLast7Days", "numBetsLast30Days", "numCommentsLast30Days"),
    3: ("bettingDaysLast7Days", "bettingDaysLast30Days", "numCommentsLast30Days"),
    4: ("bettingDaysLast7Days", "numContractsCreatedLast7Days"),
    5: ("bettingDaysLast30Days", "numContractsCreatedLast30Days"),
    6: ("bettingDaysLast30Days", "numContractsCreatedLast30Days", "Streak7DayPlus"),
    7: (
        "bettingDaysLast30Days",
        "numContractsCreatedLast7Days",
        "numCommentsLast30Days",
    ),
    8: (
        "bettingDaysLast7Days",
        "bettingDaysLast30Days",
        "numContractsCreatedLast7Days",
        "numContractsCreatedLast30Days",
    ),
    9: ("numContractsCreatedLast7Days", "numContractsCreatedLast30Days"),
    10: (IDLE_DAYS,),
}
USABLE_LOGIT_MODELS = {
    model_id: predictors
    for model_id, predictors in LOGIT_MODELS.items()
    if IDLE_DAYS not in predictors
}

# Predictors of idle days for the linear regression.
LINEAR_PREDICTORS = (
    "bettingDaysLast30Days",
    "numContractsCreatedLast30Days",
    "numBetsLast30Days",
)

# Predictors of idle days for the random forest and gradient-boosted tree regressors.
REGRESSOR_PREDICTORS = (
    "bettingDaysLast7Days",
    "bettingDaysLast30Days",
    "numBetsLast7Days",
    "numBetsLast30Days",
    "numCommentsLast7Days",
    "numCommentsLast30Days",
    "numContractsCreatedLast30Days",
    "Streak7DayPlus",
)

# Predictors of the label for the random forest classifier and the persisted risk model.
CLASSIFIER_PREDICTORS = (
    "bettingDaysLast30Days",
    "bettingDaysLast7Days",
    "numContractsCreatedLast30Days",
    "numCommentsLast30Days",
)

# Activity counts used to cluster users into segments.
SEGMENT_COLUMNS = (
    "numBetsLast30Days",
    "bettingDaysLast30Days",
    "numMarkets30Days",
    "numCommentsLast30Days",
    "numContractsCreatedLast30Days",
)
