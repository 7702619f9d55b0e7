"""Registry of streaming jobs, keyed by CLI name."""

from funnelscope.streaming.feed import CurrentStage, EventLanding, HourlyStageEntries
from funnelscope.streaming.timing import IdleAlerts, TagResponse, WorkSessions
from funnelscope.streaming.totals import AdvisorScoreboard, DailyFirstWins

STREAM_JOBS = {
    "event-landing": EventLanding,
    "current-stage": CurrentStage,
    "hourly-stage-entries": HourlyStageEntries,
    "daily-first-wins": DailyFirstWins,
    "advisor-scoreboard": AdvisorScoreboard,
    "tag-response": TagResponse,
    "idle-alerts": IdleAlerts,
    "work-sessions": WorkSessions,
}
