"""Chat support analytics: requesters, replies and unanswered requests."""
