"""Record schemas, step names and failure labels of the team stats job."""

from __future__ import annotations

from pyspark.sql import types as T

SCORER = T.StructType([
    T.StructField("scorerFirstName", T.StringType()),
    T.StructField("scorerLastName", T.StringType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("goalAssists", T.IntegerType()),
    T.StructField("games", T.IntegerType()),
])

RAW_TEAM = T.StructType([
    T.StructField("teamName", T.StringType()),
    T.StructField("teamScore", T.IntegerType()),
    T.StructField("scorers", T.ArrayType(SCORER)),
])

TOP_SCORER = T.StructType([
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("games", T.IntegerType()),
])

BEST_PASSER = T.StructType([
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("goalAssists", T.IntegerType()),
    T.StructField("games", T.IntegerType()),
])

# The stats table as stored: wide integers, nested winners, the run stamp.
STATS_TABLE_DDL = (
    "teamName STRING, teamScore BIGINT, teamTotalGoals BIGINT, teamSlogan STRING, "
    "topScorerStats STRUCT<firstName: STRING, lastName: STRING, goals: BIGINT, games: BIGINT>, "
    "bestPasserStats STRUCT<firstName: STRING, lastName: STRING, goalAssists: BIGINT, games: BIGINT>, "
    "ingestionDate TIMESTAMP, ingestionDay DATE"
)

FAILURE_COLUMNS = ["featureName", "pipelineStep", "jobName", "inputElement",
                   "exceptionType", "stackTrace", "componentType", "dwhCreationDate"]

FAILURE_TABLE_DDL = (
    "featureName STRING, pipelineStep STRING, jobName STRING, inputElement STRING, "
    "exceptionType STRING, stackTrace STRING, componentType STRING, dwhCreationDate TIMESTAMP"
)

# Step names of the guarded chain, in order; `Deserialize` precedes them for text input.
STEP_DESERIALIZE = "Deserialize"
STEP_VALIDATE = "Validate fields"
STEP_COMPUTE = "Compute team stats"
STEP_SLOGAN = "Add team slogan"

# Exception labels written to the dead-letter table.
EXC_MALFORMED = "MalformedJsonException"
EXC_VALIDATOR = "TeamStatsRawValidatorException"
EXC_NULL_POINTER = "NullPointerException"
EXC_NO_SUCH_ELEMENT = "NoSuchElementException"
EXC_ILLEGAL_ARGUMENT = "IllegalArgumentException"
EXC_ILLEGAL_STATE = "IllegalStateException"

# Messages carried into the stack trace text.
MSG_EMPTY_NAME = "Team name cannot be null or empty"
MSG_NO_SLOGAN = "No slogan for team : "
MSG_BAD_SLOGAN_FILE = "Error Json deserialization"
MSG_MALFORMED = "Malformed team JSON"

# Flat output columns of the transform (the nested winners spelled out).
FLAT_STATS_COLUMNS = ["teamScore", "teamTotalGoals", "teamSlogan",
                      "top_first_name", "top_last_name", "top_goals", "top_games",
                      "best_first_name", "best_last_name", "best_assists", "best_games"]
