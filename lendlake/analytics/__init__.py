"""Reports and estimates on top of the raw tables and marts: exposure, holders, liquidations, contagion and rates."""
