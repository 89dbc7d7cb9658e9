"""Tests for the training-data operators. All texts, chats and personal data in these tests are synthetic."""
