"""Tunable limits used when the library chooses a physical strategy.

The values are module attributes so a job can adjust them before it builds a plan,
for example ``learnrank.config.BROADCAST_MAX_ROWS = 0`` forces the shuffled path.
"""

# A side of a join is broadcast only when a count proves it has at most this many
# rows. Catalogue-sized tables (items, scopes) normally qualify; user-sized and
# log-sized tables never do.
BROADCAST_MAX_ROWS = 2_000_000

# Number of salt values used to spread one hot join key over several tasks when the
# smaller side is too large to broadcast.
SALT_BUCKETS = 32

# Target rows per range bucket when ordinals are assigned without a global window.
ROWS_PER_ORDINAL_BUCKET = 2_000_000

# Largest number of items for which the products of all item columns with each other are summed
# in one pass and decomposed on the driver; more items take a search for the wanted vectors alone.
GRAMIAN_MAX_ITEMS = 4096

# Largest count of numbers (items times vectors) that this search may hold on the driver; beyond it
# the vectors stay distributed too.
LANCZOS_MAX_NUMBERS = 60_000_000

# Accuracy argument of percentile_approx when bucket bounds are sampled.
QUANTILE_ACCURACY = 10_000
