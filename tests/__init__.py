"""Tests for ebbflow."""
