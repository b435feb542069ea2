"""Feature encoding, stratified sampling, boosted trees and their evaluation."""
