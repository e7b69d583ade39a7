"""Business constants and defaults shared across jobs."""

# Garment attributes that apply only to some product families.
GARMENT_ATTRIBUTES = (
    "waist_type",
    "length_type",
    "silhouette_type",
    "neck_lapel_type",
    "sleeve_length_type",
    "woven_structure",
    "knit_structure",
)

# Columns that are too sparse to use as forecast features.
SPARSE_COLUMNS = ("heel_shape_type", "toecap_type", "archetype")

# Fill values and sentinels for missing data.
MISSING_ATTRIBUTE = "MISSING_VALUE"
NOT_APPLICABLE_ATTRIBUTE = "NOT_APPLICABLE"
DEFAULT_PRINT_TYPE = "Sin Estampado"
MISSING_CATEGORY = "MISSING"
UNKNOWN = "UNKNOWN"
NO_CLUSTER = -1

# Image embeddings, and style and colour clustering.
EMBEDDING_SIZE = 128
NUM_PCA_COMPONENTS = 83
NUM_STYLE_CLUSTERS = 22
NUM_COLOR_CLUSTERS = 15
NUM_NEIGHBORS = 10

# Launch performance is measured over the first three weeks, with a secondary six-week window.
LAUNCH_WEEKS = 3
LONG_LAUNCH_WEEKS = 6

# Training.
SEED = 42
ENSEMBLE_SIZE = 5
BOOSTING_ROUNDS = 1000
TRAINING_SEASONS = (86, 87, 88)
VALIDATION_SEASON = 89

# Planning: stockouts cost more than overstock, so forecasts are raised by 9%.
SAFETY_FACTOR = 1.09
MAX_WEEKS = 30

# Computed values are rounded to this many decimal places before being compared with a threshold.
COMPARISON_DECIMALS = 6
