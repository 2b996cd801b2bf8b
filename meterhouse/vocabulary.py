"""Gateway codes and business labels used in tables and on the dashboard."""

BUSINESS_TIMEZONE = "Asia/Shanghai"

# Log type codes and their display names.
TOPUP, CALL, ADMIN, ERROR, SYSTEM = 1, 2, 3, 4, 5
LOG_TYPE_NAMES = {
    TOPUP: "充值",
    CALL: "消费",
    ADMIN: "管理",
    ERROR: "错误",
    SYSTEM: "系统",
}
UNKNOWN_TYPE_NAME = "未知"
NUMBERED_TYPE_PREFIX = "类型"

# User segments. Each paid segment maps to its minimum lifetime top-up amount.
UNPAID_SEGMENT = "0_未付费"
PAID_SEGMENTS = {"1_轻度": 0, "2_中度": 10, "3_重度": 100}

# Lifetime call count ranges, mapped to their lower bounds.
CALL_RANGES = {"<5次": 0, "5-15次": 5, "15-50次": 15, "50-100次": 50, ">100次": 100}

# Purchase frequency tiers, mapped to their minimum top-up counts.
PURCHASE_TIERS = {
    "single_purchase": 1,
    "low_frequency": 2,
    "mid_frequency": 6,
    "high_frequency": 21,
}

# Cohort conversion windows, in days since the first call.
CONVERSION_HORIZONS = (0, 3, 7, 30)

# Fallback values for a missing first-call model name and a missing email domain.
UNKNOWN_MODEL = "Unknown"
UNKNOWN_EMAIL_DOMAIN = "unknown.com"
