"""Default modelling parameters shared across jobs."""

# Upper bound on remaining useful life (RUL). Healthier engines show no degradation to learn from.
RUL_CAP = 125

# Number of readings per sequence model input window.
SEQ_LEN = 50

# A feature is near-constant unless its standard deviation (or variance, in the stricter filter) exceeds this.
SPREAD_THRESHOLD = 0.01

# Costs of a preventive replacement and an in-service failure.
PREVENTIVE_COST = 10_000.0
FAILURE_COST = 100_000.0

# Maximum acceptable model RMSE on in-service engines, in cycles.
TARGET_RMSE = 20.0

# Dropout rate, and the number of dropout passes and ensemble members used to estimate uncertainty.
DROPOUT = 0.2
DROPOUT_PASSES = 40
ENSEMBLE_MEMBERS = 6

SEED = 42
