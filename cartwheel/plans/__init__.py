"""Reports, dashboard roll-ups, checks, loads and analyses over the shop tables."""
