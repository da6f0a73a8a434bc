"""The fixed parts of the scoring profile: steps, windows, bands and names.

Label weights are not here; they are input data (see ``functions.weights``).
Every step list is ordered as it is applied: the first rule that holds wins.
"""

from __future__ import annotations

# Category bands, left-closed, highest first: (lower edge, label).
CATEGORY_BANDS = [(900, "Excellent"), (800, "High"), (600, "Medium"), (300, "Low")]
LOWEST_CATEGORY = "Very Poor"
# All five categories, best first; summaries and briefs list them in this order.
CATEGORIES = ["Excellent", "High", "Medium", "Low", "Very Poor"]

BASE_SCORE = 1000
MIN_SCORE = 0

# Ticket duration step: (hours strictly above, points); otherwise 0.
TICKET_DURATION_STEPS = [(168, -30), (120, -20), (72, -12), (24, -6)]
# Call duration step on call hours: (hours strictly above, points); otherwise 0.
CALL_DURATION_STEPS = [(1, -15), (0.5, -8), (0.25, -3)]
# Downtime factor for outages and activities: (hours strictly above, factor); otherwise 1.
DOWNTIME_FACTORS = [(24, 36), (21, 32), (18, 28), (16, 24), (12, 20), (10, 16), (7, 12), (4, 8), (0, 4)]
DOWNTIME_FACTOR_DEFAULT = 1
# Age decay on whole elapsed days: (days at most, factor); otherwise 0.5.
AGE_DECAY = [(7, "1.0"), (30, "0.9"), (90, "0.8"), (180, "0.7")]
AGE_DECAY_DEFAULT = "0.5"
OUTAGE_BASE = 16
ACTIVITY_BASE = 4
# Activity statuses that count one point each instead of the weighted term.
OPEN_ACTIVITY_STATUSES = ["SUBMITTED", "PENDING"]
# Stored activity statuses that scoring reads; the test is exact and case-sensitive.
ACCEPTED_ACTIVITY_STATUSES = ["COMPLETED", "PENDING", "SUBMITTED"]

# Recency windows in days, with the charge per ticket, per call and per call hour
# for a row that falls in the window.  Windows nest, so charges add up.
RECENCY_WINDOWS = [7, 30, 90, 180]
RECENCY_CHARGES = {7: (15, 8, 5), 30: (7, 4, 2), 90: (3, 2, 0), 180: (1, 1, 0)}

# Frequency multiplier on total interactions: (count strictly above, factor); otherwise 1.0.
FREQUENCY_MULTIPLIERS = [(100, "5.0"), (50, "4.0"), (20, "2.5"), (10, "1.8"), (5, "1.4")]
FREQUENCY_DEFAULT = "1.0"

# Weight dimensions of the profile and the cleaned column each one weighs.
WEIGHT_DIMENSIONS = [
    "ticket_type", "ticket_fault", "ticket_sub_fault",
    "call_group", "call_fault", "call_sub_type",
    "outage_type", "activity_service",
]

# The ticket type that marks a complaint (exact, case-sensitive).
COMPLAINT_TYPE = "Complaint"
