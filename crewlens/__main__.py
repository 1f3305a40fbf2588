from crewlens.cli import main

main()
