"""Column names, value domains and feature order of the contact data model."""

from __future__ import annotations

# The 21 source attributes of a contact, in table order (age through y).
SOURCE_COLUMNS = [
    "age", "job", "marital", "education", "credit_default", "housing", "loan",
    "contact", "month", "day_of_week", "duration", "campaign", "pdays",
    "previous", "poutcome", "emp_var_rate", "cons_price_idx", "cons_conf_idx",
    "euribor3m", "nr_employed", "y",
]

# Record-keeping columns of campaign_contacts that precede the attributes.
KEY_COLUMNS = ["contact_id", "campaign_id", "client_id", "contacted_at", "loaded_at"]

INTEGER_SOURCE_COLUMNS = ["age", "duration", "campaign", "pdays", "previous"]
DOUBLE_SOURCE_COLUMNS = ["emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed"]
STRING_SOURCE_COLUMNS = [c for c in SOURCE_COLUMNS
                         if c not in INTEGER_SOURCE_COLUMNS + DOUBLE_SOURCE_COLUMNS]

# Names used by the raw extract files and scoring messages, and ours.
SOURCE_SPELLINGS = {
    "emp.var.rate": "emp_var_rate",
    "cons.price.idx": "cons_price_idx",
    "cons.conf.idx": "cons_conf_idx",
    "nr.employed": "nr_employed",
    "default": "credit_default",
}


def canonical_name(source_name: str) -> str:
    """Our column name for a source spelling: dots become underscores, default is renamed."""
    return SOURCE_SPELLINGS.get(source_name, source_name.replace(".", "_"))


def source_name(column: str) -> str:
    """The source spelling of one of our column names."""
    for src, ours in SOURCE_SPELLINGS.items():
        if ours == column:
            return src
    return column


# Model features: eight numeric ones, then thirteen encoded ones.  The order is
# part of the model contract (a saved model reads its vector in this order).
NUMERIC_FEATURES = [
    "age", "emp_var_rate", "cons_conf_idx", "euribor3m", "nr_employed",
    "campaign", "pdays", "cons_price_idx",
]
ENCODED_FEATURES = [
    "credit_default", "housing", "loan", "contact", "previous", "poutcome",
    "marital_te", "education_te", "job_te",
    "month_sin", "month_cos", "day_sin", "day_cos",
]
FEATURES = NUMERIC_FEATURES + ENCODED_FEATURES

# The six 0/1 flags among the features.
FLAG_FEATURES = ["credit_default", "housing", "loan", "contact", "previous", "poutcome"]

# Integer-typed features of the engineered table (the rest are doubles).
INTEGER_FEATURES = ["euribor3m", "campaign", "pdays"] + FLAG_FEATURES

# Category columns target-encoded into <name>_te.
TARGET_ENCODED = ["job", "marital", "education"]

LABEL = "y"

# Value domains of the recoded categories, as the campaign data defines them.
FLAG_DOMAINS = {
    "credit_default": ["no", "yes", "unknown"],
    "housing": ["no", "yes", "unknown"],
    "loan": ["no", "yes", "unknown"],
    "contact": ["cellular", "telephone"],
    "poutcome": ["failure", "nonexistent", "success"],
    "y": ["no", "yes"],
}

# The value that maps to 1 for each flag; note that credit_default is 1 for 'no'.
FLAG_POSITIVE = {
    "credit_default": "no",
    "housing": "yes",
    "loan": "yes",
    "contact": "cellular",
    "poutcome": "success",
    "y": "yes",
}

# Calendar ordinals: months jan..dec are 1..12, weekdays mon..sun are 1..7.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

# Right-closed interval bin edges used by the segment profile.
AGE_EDGES = [15, 20, 30, 40, 50, 60, 70, 80, 90, 100]
CALL_EDGES = [1, 6, 11, 16, 21, 26, 31, 36, 41, 46, 51, 56]

# Inclusive upper edges of the five call-duration bands (the last is open).
DURATION_EDGES = [102, 180, 319, 645]

# The eleven segment features of the conversion profile.
SEGMENT_FEATURES = [
    "age_grp", "no_calls", "job", "marital", "education", "contact", "loan",
    "housing", "poutcome", "month", "day_of_week",
]

# Known values of the category columns of a clean contact table.
CATEGORIES = {
    "job": ["admin.", "blue-collar", "entrepreneur", "housemaid", "management", "retired", "self-employed", "services",
            "student", "technician", "unemployed", "unknown"],
    "marital": ["divorced", "married", "single", "unknown"],
    "education": ["basic.4y", "basic.6y", "basic.9y", "high.school", "illiterate", "professional.course",
                  "university.degree", "unknown"],
    "month": MONTHS,
    "day_of_week": WEEKDAYS,
    **FLAG_DOMAINS,
}
