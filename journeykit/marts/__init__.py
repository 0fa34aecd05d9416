"""Channel KPIs, funnels, cohorts and campaign reports over the star schema."""
