"""Jobs for data cleaning, descriptive statistics and hypothesis testing."""
