"""Forecasting and segmentation models. Forecasts train on one period and predict a later one."""
