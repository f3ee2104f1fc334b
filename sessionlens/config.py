"""Domain constants of the detective-game telemetry.

These values define the game's stages, quiz targets, event vocabulary and the
cleaning rules applied to raw logs. They are stated here once so every operator
and job uses the same definitions; callers can pass their own where an operator
takes them as arguments.
"""

from __future__ import annotations

# Stages (level groups) in play order, with their inclusive level ranges and
# the quiz targets each stage serves.
STAGES = ("0-4", "5-12", "13-22")
STAGE_LEVELS = {"0-4": (0, 4), "5-12": (5, 12), "13-22": (13, 22)}
STAGE_TARGETS = {"0-4": (1, 3), "5-12": (4, 13), "13-22": (14, 18)}
N_TARGETS = 18
TARGETS = tuple(range(1, N_TARGETS + 1))


def stage_of_target(target: int) -> str:
    for stage, (lo, hi) in STAGE_TARGETS.items():
        if lo <= target <= hi:
            return stage
    raise ValueError(f"target {target} is outside 1-{N_TARGETS}")


# The 11 event names and 6 click names that get their own features.
EVENT_NAMES = (
    "checkpoint", "cutscene_click", "map_click", "map_hover", "navigate_click",
    "notebook_click", "notification_click", "object_click", "object_hover",
    "observation_click", "person_click",
)
CLICK_NAMES = ("basic", "undefined", "close", "open", "prev", "next")

# Numeric columns summarised per session and stage, in feature order.
NUMERIC_COLUMNS = (
    "elapsed_time", "page", "room_coor_x", "room_coor_y", "screen_coor_x",
    "screen_coor_y", "hover_duration", "elapsed_time_diff",
)
# Category columns whose distinct values are counted.
CATEGORY_COLUMNS = ("event_name", "name", "fqid", "room_fqid", "text_fqid")
# Columns whose nulls become a "<column>_None" placeholder before counting.
PLACEHOLDER_COLUMNS = ("fqid", "text_fqid")

# Dwell (elapsed_time_diff) is clipped into this range.
DWELL_MIN = 0
DWELL_MAX = 1_000_000_000

# Idle thresholds in milliseconds: 10 s, 100 s, 500 s, 1,000 s and one hour.
IDLE_THRESHOLDS_MS = (10_000, 100_000, 500_000, 1_000_000, 3_600_000)

# Quantiles of dwell reported per event name.
DWELL_QUANTILES = (0.1, 0.3, 0.7, 0.9)

# Groups of related objects, named by their first member.
KEYWORD_GROUPS = {
    "ledger": ("ledger", "ledger.page.match"),
    "curator": ("curator", "directory.closeup.curator", "curator_specs"),
    "reader": ("reader", "reader.film2.match"),
}

# fqid of the checkpoint that closes each stage.
CLOSING_CHECKPOINTS = {"0-4": "act1_end_c", "5-12": "act2_end_c", "13-22": "act3_end_c"}

# Event-name and click-name filters for the click-box features.
NAVIGATE_EVENT = "navigate_click"
PERSON_EVENT = "person_click"

# ---------------------------------------------------------------------------
# Raw-log cleaning rules.
# ---------------------------------------------------------------------------

# Payload keys decoded from raw lines (the ones the game analysis reads).
RAW_STRING_KEYS = (
    "type", "subtype", "name", "fqid", "room_fqid", "text_fqid", "text", "cur_cmd_fqid",
)

# Deny lists: a raw line is dropped when any of these columns holds a listed value.
RAW_DENY = {
    "type": ("quizquestion", "endgame", "quiz"),
    "event_custom": (1, 11, 12, 23, 24),
    "name": ("choice",),
    "subtype": ("wildcard",),
    "room_fqid": ("coast.trail",),
    "level": (23, 24),
}
# Notebook use in these rooms is dropped too.
RAW_NOTEBOOK_SUBTYPE = "notebook"
RAW_NOTEBOOK_DENY_ROOMS = ("council_0.chamber", "council_1.chamber", "council_2.chamber")
# Lines on this object are dropped after numbering unless they are checkpoints.
RAW_DROP_UNLESS_CHECKPOINT_FQID = "act2_end"
CHECKPOINT_TYPE = "checkpoint"

# Closing-dialogue rules, act k = 1, 2, 3: after the act's first checkpoint
# (type checkpoint, fqid act{k}_end_c) the dialogue line
# council_{k-1}.chamber.act{k}_end_c is dropped.
CLOSING_DIALOGUE_RULES = tuple(
    (f"act{k}_end_c", f"council_{k - 1}.chamber.act{k}_end_c") for k in (1, 2, 3)
)

# text_fqid of the event that starts a session's numbering.
START_MARKER = "guild.attic.intro"

# Files with fewer lines than this are skipped by the raw-log job.
MIN_FILE_LINES = 5

# A raw file is read as Python literals when fewer than this share of its
# lines contain the double-quoted key "fqid".
JSON_SHARE_CUTOFF = 0.7
JSON_PROBE = '"fqid"'

# Sentinel values that stand for missing in raw payloads.
TEXT_NULL_SENTINEL = "null"
FQID_NULL_SENTINEL = "0"

# ---------------------------------------------------------------------------
# Training and evaluation settings.
# ---------------------------------------------------------------------------

N_FOLDS = 5
FOLD_SEED = 41
NULL_SHARE_LIMIT = 0.9
SCORE_CUTOFF = 0.62
DEFAULT_THRESHOLD = 0.62
# Thresholds searched, as integers over 1000: 0.600 to 0.650 in steps of 0.001.
THRESHOLD_GRID_MILLIS = (600, 650)
# Boosted-tree settings: depth 4, rate 0.02, up to 2,500 trees, 80 % rows,
# half the features per tree, patience 50 rounds.
GBT_PARAMS = {
    "max_depth": 4,
    "step_size": 0.02,
    "max_iter": 2500,
    "subsampling_rate": 0.8,
    "feature_subset": "0.5",
    "patience": 50,
}
