"""Domain constants: the codes used in the app's tables and the dashboard's thresholds."""

# Check-in outcomes and their display labels.
OUTCOME_LABELS = {
    "on_time": "On time",
    "late": "Late",
    "missed": "Missed",
    "menstruation": "Menstruation",
}
# Outcomes that count as completing the habit, and those that quality reports break out.
COMPLETED_OUTCOMES = ("on_time", "late")
GRADED_OUTCOMES = ("on_time", "late", "missed")

# Check-in categories, ordered by time of day.
CATEGORIES = ("fajr", "dhuhr", "asr", "maghrib", "isha")

# Login providers, in chart order.
ANONYMOUS = "anonymous"
PROVIDERS = (ANONYMOUS, "google", "apple")

# The only subscription status that does not count as paying.
FREE_PLAN = "free"

# Retention windows, as inclusive day offsets from a user's signup date.
RETENTION_WINDOWS = {"d1": (1, 2), "d7": (7, 9), "d30": (28, 31)}

# Lower bounds of the streak buckets 0, 1-2, 3-6, 7-13, 14-29, 30-59 and 60+.
STREAK_BUCKET_EDGES = (0, 1, 3, 7, 14, 30, 60)

# App stores and their rating scale.
IOS = "ios"
PLAY = "play"
STORES = (IOS, PLAY)
STARS = (1, 2, 3, 4, 5)
COMPLAINT_MAX_STARS = 2

# Default all-time Android metrics, used until a snapshot contains manually entered values.
PLAY_ALL_TIME_DEFAULTS = {"rating_all_time": 4.82, "reviews_all_time": 94261}

# Reliability metrics with their short names, and the app store's threshold for each.
VITALS = {"crashRate": "crash", "anrRate": "anr"}
VITALS_THRESHOLDS = {"crashRate": 0.0109, "anrRate": 0.0047}

# Outreach statuses from least to most advanced, and the markets where outreach is not allowed.
LEAD_STATUSES = ("unknown", "queued", "contacted", "bounced", "replied")
RESTRICTED_MARKETS = ("EU", "UK")

# Change types that the spreadsheet logs automatically.
NOISE_TYPES = ("system", "error")
