"""Tests for journeykit. All people, places, brands and figures in the test data are fictional."""
