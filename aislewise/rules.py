"""Business rule constants for validating catalog records and deriving product attributes."""

from decimal import Decimal

# Required product fields and their maximum lengths in code points.
REQUIRED_FIELD_MAX_LENGTHS = {"product_id": 100, "name": 500, "url": 1000}

# Maximum code points in a category or company name, and in a description truncated from a title.
MAX_NAME_LENGTH = 255
DESCRIPTION_LENGTH = 200

# Maximum number of leading title words used as the brand.
BRAND_WORDS = 3

# Valid price range in dollars and maximum star rating. The patterns in `functions.parsing`
# hard-code the same upper bounds.
MIN_PRICE = Decimal("0.01")
MAX_PRICE = 1_000_000
MAX_RATING = 5

# Minimum rating for a highly rated product. Featured products also need the minimum review count.
HIGH_RATING = Decimal("4.5")
FEATURED_REVIEWS_THRESHOLD = 100

# Placeholders for values missing from a page or record.
PLACEHOLDER_ID_PREFIX = "UNKNOWN_"
PLACEHOLDER_TITLE = "Unknown Product"
PLACEHOLDER_NAME = "Unknown"
PLACEHOLDER_COMPANY = "Unknown"
PLACEHOLDER_CATEGORY = "Uncategorized"
