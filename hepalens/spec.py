"""The lab record and the names every job agrees on."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of one blood-test record, in the order producers write them
# and CSV files list them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("Age", T.IntegerType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Total_Bilirubin", T.FloatType()),
        T.StructField("Direct_Bilirubin", T.FloatType()),
        T.StructField("Alkphos", T.IntegerType()),
        T.StructField("Sgpt", T.IntegerType()),
        T.StructField("Sgot", T.IntegerType()),
        T.StructField("Total_Proteins", T.FloatType()),
        T.StructField("Albumin", T.FloatType()),
        T.StructField("A_G_Ratio", T.FloatType()),
        T.StructField("Result", T.IntegerType()),
    ]
)
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]
INPUT_FIELDS = RECORD_FIELDS[:-1]

# Lab columns whose missing values are filled with the training mean.
LAB_COLUMNS = [
    "Total_Bilirubin",
    "Direct_Bilirubin",
    "Alkphos",
    "Sgpt",
    "Sgot",
    "Total_Proteins",
    "Albumin",
    "A_G_Ratio",
]
INT_LAB_COLUMNS = ["Alkphos", "Sgpt", "Sgot"]

GENDER_FLAG = "Gender_numeric"
# Feature vector slots, in order: age, the gender flag, then the lab columns.
FEATURE_SLOTS = ["Age", GENDER_FLAG] + LAB_COLUMNS

# The one gender spelling that encodes as 0; every other value encodes as 1.
GENDER_ZERO = "Female"

# Diagnosis texts written next to a prediction; 1 is the sick class.
SICK = "Malade du foie"
HEALTHY = "Non malade du foie"
POSITIVE_CLASS = 1.0

# Raw result codes: 1 sick, 2 not sick.  Training maps them to 1 and 0.
RESULT_SICK = 1
RESULT_HEALTHY = 2

# Reproducible train/test assignment: md5 of "<seed>:<key>", 70 of 100 buckets train.
SPLIT_SEED = 42
TRAIN_PERCENT = 70

# Overfit flag: train accuracy above test accuracy by strictly more than this.
OVERFIT_THRESHOLD = 0.1

# The offline message envelope: the columns a Kafka source returns.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)
MESSAGE_IDENTITY = ["topic", "partition", "offset"]
# The Spark data source that reads and writes topics.
TOPIC_FORMAT = "kafka"

# Stored log of scored rows: job and micro-batch, write time, record, outcome.
PREDICTION_COLUMNS = (
    ["job_id", "batch_id", "written_at"] + RECORD_FIELDS + ["prediction", "diagnosis"]
)
SCORED_COLUMNS = RECORD_FIELDS + ["prediction", "diagnosis"]

# Chart indicators of the dashboard.
BOX_INDICATORS = ["Total_Bilirubin", "Sgpt", "Sgot"]
PROFILE_INDICATORS = ["Total_Bilirubin", "Sgpt", "Sgot", "Albumin"]
SERIES_INDICATORS = ["Total_Bilirubin", "Direct_Bilirubin", "Sgpt", "Sgot"]

DEFAULT_VIEW_ID = 1
RECENT_MESSAGES = 100
