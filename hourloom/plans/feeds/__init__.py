"""Jobs for the modelled air and weather feeds, from fetched payloads to the merged dataset."""
