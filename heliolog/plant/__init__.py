"""Analyses of the stored engine, meter, weather, irradiance and thermocouple series."""
