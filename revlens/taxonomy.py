"""The review taxonomy: aspect and polarity labels, compared exactly as stored."""

# The eleven aspect labels, in Arabic as the model is asked to spell them:
# cleanliness, quality, staff, customer service, crowding, price, location,
# maintenance, amenities, variety, opening hours.
ASPECTS = (
    "النظافة",
    "الجودة",
    "الموظفين",
    "خدمة العملاء",
    "الزحام",
    "السعر",
    "الموقع",
    "الصيانة",
    "المرافق",
    "التنوع",
    "ساعات العمل",
)

# The three polarity labels: positive, negative, neutral.
POSITIVE = "إيجابي"
NEGATIVE = "سلبي"
NEUTRAL = "محايد"
POLARITIES = (POSITIVE, NEGATIVE, NEUTRAL)

# Aspect values that mark a failed enrichment rather than a mention.
SYSTEM_ASPECTS = ("System", "Error")
FAILURE_ASPECT = "System"

# Failure codes carried in-band as [{"aspect": "System", "polarity": CODE}].
TIMEOUT = "TIMEOUT"
INTERNAL_ERROR = "INTERNAL_ERROR"
NO_CANDIDATES = "NO_CANDIDATES"
NO_CONTENT = "NO_CONTENT"
JSON_ERROR = "JSON_ERROR"
NOT_ARRAY = "NOT_ARRAY"
NO_VALID_ASPECTS = "NO_VALID_ASPECTS"
