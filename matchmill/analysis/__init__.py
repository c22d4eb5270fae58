"""Champion, team and player analyses not covered by the dashboard."""
