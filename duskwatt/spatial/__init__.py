"""Spatial analysis of lights: neighbours, continuous runs, missing circuits, load maps and crew zones."""
