"""Models trained on order data: cancellation risk, revenue forecast and customer segmentation."""
