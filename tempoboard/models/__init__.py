"""Statistical models of players and plays. Fitted models are stored as regular tables."""
